"""Test data. All rows are synthetic, and much of the text is intentionally malformed."""

import random
from datetime import timedelta

from bedspan.schema import PATIENT_RECORD
from tests.support import parse_utc_timestamp

NAN, INF = float("nan"), float("inf")

CODE_LIST_VALUES = [
    *(None, "", "  ", "\t", ",", " , ,", "0"),
    *(
        "A1",
        "a1",
        " A 1 ",
        "A1,a1,A1",
        "A1,,B2,",
        ",B2",
        "B2,\tC3\n",
        "A1,B2,C3",
        "C3\x0b,\fA1\r",
    ),
    *("Ñ4", "ñ4,I5", "A1\xa0", "\xa0", "x=y", "a'b\\c", "～", "\U0001f600", "NA"),
    ",".join(f"L{i % 90}" for i in range(150)),
]
INDICATOR_VALUES = [None, 0, 1, 1, 2, 2, -1, 9, -999, -1000, -9999]
PREDICTOR_VALUES = {
    **dict.fromkeys(["dementia", "constipation", "deafness"], INDICATOR_VALUES),
    "low_vision": [None, -1, -5],
    "barthel": [None, NAN, -999.0, 0.0, -0.0, 19.99, 20.0, 61.0, 91.0, 99.0, 100.0],
    "pfeiffer": [None, -1000.0, 0.0, 2.0, 4.0, 8.0, 1e-30, 1e30],
    "barthel_diff": [None, -1000, -999, -21, -20, 20, 21, 2**31 - 1],
    "pfeiffer_diff": [None, -9999, -3, -2, 2, 3, -(2**31)],
    "hemoglobin": [None, NAN, INF, -INF, 11.99, 12.0],
    "creatinine": [None, -9999.0, -999.5, 1.11, 1.12, 278.0],
    "albumin": [None, NAN, 3.5, 5.1, 5.11],
    **dict.fromkeys(
        ["diag_main", "diag_sec", "proc_main", "proc_sec"], CODE_LIST_VALUES
    ),
    "ext_causes": [",", ",,"],
    "readmission": [None, -1, 0, 0, 1, 3],
}
STAY_DAYS = [None, -3, 0, 301, *[1, 11, 12, 41, 42, 70, 71, 300] * 2]
HOSPITAL_IDS = [None, 1, 1, 1, 2, 3, 4, 2**40]
SCORE_VALUES = [
    None,
    NAN,
    INF,
    -INF,
    -2.5,
    -1e-20,
    -0.0,
    0.0,
    0.25,
    0.25,
    1.0,
    1.01,
    3e20,
]
# Timestamps at and near UTC day, week, month and quarter boundaries.
TIMESTAMPS = [
    parse_utc_timestamp(text)
    for text in (
        "1969-12-31T23:59:59.5",
        "2022-12-31T23:59:59.999999",
        "2023-01-01T00:00:00",
        "2023-01-02T00:00:00",
        "2023-03-12T09:30:00",
        "2023-03-31T23:59:59",
        "2023-04-01T00:00:00",
        "2023-11-05T08:30:00",
    )
]

VALID_EXPORT_FIELDS = "7;0;1;2;1;50;3;-5;+2;12.5;1.12;5.1;A1;B2,C3;P1;NA;;0;12".split(
    ";"
)


def make_export_line(overrides: dict[int, str]) -> str:
    """Build an export line from valid defaults, overriding fields by position."""
    return ";".join(
        overrides.get(pos, field) for pos, field in enumerate(VALID_EXPORT_FIELDS)
    )


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build rows for every table with nulls, ties, duplicates, sentinels and boundary values."""
    rng = random.Random(7)

    def sample_row(**column_values: list) -> dict:
        return {name: rng.choice(values) for name, values in column_values.items()}

    ids = [None, -1000, 2**40, *[5] * 20, *range(60)]
    stay_meta = {
        "hospital_id": HOSPITAL_IDS,
        "admitted_at": [None, *TIMESTAMPS],
        "received_at": TIMESTAMPS,
    }
    unseen = {
        "readmission": [None, 0, 3, 8],
        "diag_main": [*CODE_LIST_VALUES, "NEW1", "new1,A1"],
    }
    admissions = [
        {"id": i, **sample_row(**PREDICTOR_VALUES | unseen | stay_meta)}
        for i in range(60)
    ]
    discharges = [
        {
            "notice_id": i,
            **sample_row(stay_id=ids, stay_days=STAY_DAYS, received_at=TIMESTAMPS[:3]),
        }
        for i in range(80)
    ]
    forecast_meta = {
        "stay_id": ids,
        "hospital_id": HOSPITAL_IDS,
        "forecast_at": [None, *TIMESTAMPS],
    }
    scores = {f"score_{k}": SCORE_VALUES for k in range(1, 5)}
    predictions = [None, 0, 7, *[1, 2, 3, 4] * 3]
    weights = {
        f"weight_{k}": [None, NAN, INF, -0.5, 0.0, 0.25, 0.25, 1.0] for k in range(1, 5)
    }
    return {
        "stays": [
            sample_row(id=ids, stay_days=STAY_DAYS, **PREDICTOR_VALUES, **stay_meta)
            for _ in range(400)
        ],
        "stay_export_lines": _make_edge_case_export_lines(rng),
        "admissions": admissions + admissions[:9] + [admissions[0]] * 30,
        "discharges": discharges + discharges[:9],
        "forecasts": [
            *(
                sample_row(
                    forecaster=["a", "A", "a ", "ñ"],
                    prediction=predictions,
                    stay_days=STAY_DAYS,
                )
                | sample_row(**forecast_meta, **scores)
                for _ in range(400)
            ),
            *(
                sample_row(
                    forecaster=["short"], prediction=[1], stay_days=[3], **forecast_meta
                )
                for _ in range(9)
            ),
            {"forecaster": "lone", "prediction": 9, "stay_days": 80, "score_4": 1.0},
            {"forecaster": "silent", "stay_days": 5, "score_4": 1.0},
        ],
        "scorecards": [
            *(
                sample_row(
                    scorecard=["one", "One", "two"],
                    feature=[
                        "intercept",
                        "diag_main",
                        "diag_sec",
                        "readmission",
                        "albumin",
                        "age",
                    ],
                    term=[
                        None,
                        "",
                        "0",
                        "1",
                        "3",
                        "-1000",
                        "a1",
                        "A1",
                        "b2",
                        "ñ4",
                        "x=y",
                        "l7",
                    ],
                    **weights,
                )
                for _ in range(200)
            ),
            {
                "scorecard": "idle",
                "feature": "diag_main",
                "term": "retired",
                "weight_2": 1.0,
            },
        ],
        "hospitals": [
            {"hospital_name": "Made-up Infirmary", "district": district}
            for district in ("north", "North", None, "unknown", "empty")
        ],
    }


def _make_edge_case_export_lines(rng: random.Random) -> list[dict]:
    numbers = [
        "NA",
        '"NA"',
        "na",
        "",
        '""',
        '"1"',
        "3,5",
        "1.0",
        "1.",
        ".5",
        "2d",
        "1f",
        "0x1",
    ]
    numbers += [
        "pending",
        "-",
        "+1",
        "-0",
        "007",
        "٣",
        "3000000000",
        "99999999999999999999",
    ]
    code_lists = [
        "NA",
        '"NA"',
        "",
        '""',
        " ",
        '"A1;B2"',
        '"a1, ñ4"',
        " A1 ,\tB2",
        "a\\",
        '"a\\"',
        "#1",
    ]
    days = ["NA", "0", "1", "41", "42", "71", "300", "301"]
    valid_line = make_export_line({})
    texts = ["", "   ", " \t ", ";", "#note", "NA", ";".join(PATIENT_RECORD.names)]
    texts += [
        valid_line,
        valid_line,
        f"{valid_line};",
        f"{valid_line};x;y",
        valid_line[:-3],
    ]
    texts += [
        make_export_line({pos: text}) for pos in (0, 7, 9, 18) for text in numbers
    ]
    texts += [
        make_export_line({pos: text, 18: rng.choice(days)})
        for pos in (12, 16)
        for text in code_lists
    ]
    file_names = ["a.csv", "A.csv", "007", "", "_x", "dir/b=1 %20+.csv", "año.csv"]
    files = {
        name: [header]
        for name, header in zip(
            file_names, ["ID;X", "", valid_line, " ", "h", "h", "h"]
        )
    }
    for text in texts:
        files[rng.choice(file_names)].append(text)
    files["only-header.csv"] = ["id;dementia"]
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ] + [{"file_name": "headless.csv", "line_no": 2, "line_text": valid_line}]


def generate_learnable_stays(
    n_stays: int, seed: int = 1, noise: float = 0.1
) -> list[dict]:
    """Generate stays whose main diagnosis sets the label; a `noise` fraction get random labels."""
    rng = random.Random(seed)
    days = [5, 20, 50, 100]
    stays = []
    for stay_id in range(n_stays):
        class_idx = rng.choices(range(4), [4, 3, 2, 1])[0]
        admitted_at = parse_utc_timestamp("2022-01-01") + timedelta(
            days=rng.uniform(0, 365)
        )
        stays.append(
            {
                **{
                    name: rng.choice(values)
                    for name, values in PREDICTOR_VALUES.items()
                },
                "id": stay_id,
                "diag_main": f"K{class_idx}.{rng.randrange(3)}",
                "diag_sec": rng.choice(CODE_LIST_VALUES[:-1]),
                "proc_main": None,
                "proc_sec": f"P{rng.randrange(15)}",
                "stay_days": (
                    rng.choice(days) if rng.random() < noise else days[class_idx]
                ),
                "hospital_id": rng.choice(HOSPITAL_IDS),
                "admitted_at": admitted_at,
                "received_at": admitted_at + timedelta(days=rng.uniform(-1, 60)),
            }
        )
    edge_cases = [{"id": None}, {"id": 5}, {"admitted_at": None}, {"stay_days": None}]
    for stay in stays[::20]:
        stay.update(rng.choice(edge_cases))
    return stays


def make_export_text(stays: list[dict]) -> str:
    """Serialize stays in the semicolon-delimited export format, with a placeholder header."""

    def format_field(value: object) -> str:
        if isinstance(value, str):
            return '"' + value.replace("\n", " ").replace("\r", " ") + '"'
        return "NA" if value is None else str(value)

    lines = [
        ";".join(format_field(stay[name]) for name in PATIENT_RECORD.names)
        for stay in stays
    ]
    return "\n".join(["header", *lines])
