"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Only built-in DataFrame functions are used, so no Python runs on the executors.

1. Deduplicate identical lines to their first occurrence. Partial aggregation before the shuffle
   avoids skew, even for a line that appears in a third of all documents.
2. Filter candidates by segment. Lines within k edits have at least one of k + 1 segments in
   common, so a line that shares no segment has no near-duplicate. This lets most lines skip the
   next step with no false negatives.
3. Generate each candidate's deletion neighbourhood: a hashed key for every way to mark k gaps and
   delete zero or one character at each. Two lines are within k edits if and only if they share a
   key, so each line only needs to be paired with the earliest line for that key. Keys are
   generated per block, and only where another line has the same context (the text around the
   block).
4. Verify each candidate pair's edit distance on the actual text and drop the later line.

Lines that differ by one word are found the same way, using words instead of characters.
"""

import string
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    array_size,
    arrays_zip,
    bit_xor,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    element_at,
    explode,
    floor,
    greatest,
    ifnull,
    inline,
    least,
    left,
    levenshtein,
    lit,
    ltrim,
    octet_length,
    overlay,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from bedspan.llm.columns import drop_null_doc_ids, let, with_struct_fields
from bedspan.llm.workspace import Workspace
from bedspan.operators.reuse import materialize

# A line's position and sort key. text_hash only distinguishes rows that share a doc_id.
_PLACE = ["doc_id", "text_hash", "line_no"]


class _EditUnit(NamedTuple):
    """An edit unit (character or word): its regex, units per block and slicing function."""

    pattern: str
    per_block: int
    cut: Callable[[Column, Column, Column], Column]


_CHARACTER = _EditUnit(".", 64, substr)
_WORD = _EditUnit(
    "(?:[^ ]*+ )", 8, lambda text, start, n: F.slice(split(text, " "), start, n)
)


def drop_repeated_lines(
    docs: DataFrame, max_edits: int = 1, word_edit_from: int | None = None
) -> DataFrame:
    """Remove lines from `text` that are within `max_edits` edits of an earlier line.

    Lines are split on line feeds and never truncated. An edit inserts, deletes or replaces one
    character. A line is earlier if it has a lower doc_id or comes first in the same document, even
    if it is itself removed. Blank lines are always kept. The number of keys per line grows as its
    length to the power `max_edits`, so values above 1 are only suitable for short lines.

    Two lines with at least `word_edit_from` space-separated words are also duplicates if they
    differ by one inserted, deleted or replaced word. The minimum is needed because unrelated short
    lines often differ by a single word. None disables word-level matching.

    Adds or overwrites `n_lines` (the number of non-blank input lines) and `n_removed`; other
    columns pass through. A null text stays null and has no lines. Rows with a null doc_id are
    dropped, and rows with the same doc_id and text get the same result. Empty input returns an
    empty DataFrame.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    if word_edit_from is not None and word_edit_from < 2:
        raise ValueError("word_edit_from must be at least 2")
    docs = drop_null_doc_ids(docs)
    segment_keys = _segment_key_arrays(max_edits, word_edit_from)
    with Workspace(docs.sparkSession, "line-dedup") as workspace:
        unique_lines = workspace.store(_first_occurrences(docs, segment_keys))
        if segment_keys:
            candidates = workspace.store(
                _collect_line_numbers(_filter_shared_segments(unique_lines, workspace))
            )
            lines = workspace.store(_with_line_texts(candidates, docs))
            near_duplicates = []
            if max_edits > 0:
                near_duplicates.append(
                    workspace.store(
                        _find_char_near_duplicates(lines, max_edits, workspace)
                    )
                )
            if word_edit_from is not None:
                near_duplicates.append(
                    workspace.store(
                        _find_word_near_duplicates(lines, word_edit_from, workspace)
                    )
                )
            unique_lines = unique_lines.join(
                reduce(DataFrame.unionByName, near_duplicates), _PLACE, "left_anti"
            )
        retained_lines = materialize(_collect_line_numbers(unique_lines), "kept-lines")
    return _rewrite_documents(docs, retained_lines)


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _is_blank(line: Column) -> Column:
    return ltrim(line, lit(string.whitespace)) == ""


def _first_occurrences(docs: DataFrame, segment_keys: list[Column]) -> DataFrame:
    """Deduplicate lines by 128-bit hash, returning each one's first position and segment keys."""
    hashed = docs.select("doc_id", "text", xxhash64("text").alias("text_hash"))
    numbered_lines = posexplode(_split_lines(col("text"))).alias("line_no", "line")
    lines = hashed.select("doc_id", "text_hash", numbered_lines).where(
        ~_is_blank(col("line"))
    )
    n_spaces = octet_length("line") - octet_length(replace("line", lit(" ")))
    key_columns = [concat(*segment_keys).alias("segments")] if segment_keys else []
    occurrences = lines.withColumns(
        {"length": F.length("line"), "n_words": n_spaces + 1}
    ).select(
        *[xxhash64(lit(seed), "line").alias(f"hash_{seed}") for seed in range(2)],
        struct(*_PLACE, *key_columns).alias("occurrence"),
    )
    earliest = occurrences.groupBy("hash_0", "hash_1").agg(
        F.min("occurrence").alias("first")
    )
    return earliest.select("first.*")


def _segment_key_arrays(max_edits: int, min_words: int | None) -> list[Column]:
    """Build a line's segment key arrays. Character- or word-level near-duplicates share a key."""
    char_keys = [_segment_keys(max_edits)] if max_edits > 0 else []
    if min_words is None:
        return char_keys
    if max_edits == 1:
        # A single edit affects one word of the line with fewer words, so word keys also catch it.
        char_keys = [_keys_if(col("n_words") <= min_words, *char_keys)]
    return [*char_keys, _word_segment_keys(min_words)]


def _keys_if(condition: Column, keys: Column) -> Column:
    return when(condition, keys).otherwise(array())


def _segment_keys(max_edits: int) -> Column:
    """Hash each segment for each variant length, at every offset deletions could shift it to."""
    n_segments = max_edits + 1
    keys = []
    for n_deleted in range(max_edits + 1):
        length = col("length").cast("long") - n_deleted
        for segment in range(n_segments):
            start, end = (
                floor(length * boundary / n_segments)
                for boundary in (segment, segment + 1)
            )
            min_shift = n_deleted if segment == n_segments - 1 else 0
            max_shift = n_deleted if segment > 0 else 0
            for shift in range(min_shift, max_shift + 1):
                text = substr("line", start + shift + 1, end - start)
                keys.append(xxhash64(length, lit(segment), text))
    return array_distinct(array(*keys))


def _word_segment_keys(min_words: int) -> Column:
    """Hash both halves of a line's words, for its actual word count and for one word fewer.

    Half lengths of four or more are rounded down to an even number, so both word counts usually
    produce the same keys.
    """

    def get_half_length(n_words: Column) -> Column:
        return when(n_words < 8, shiftright(n_words, 1)).otherwise(
            2 * shiftright(n_words, 2)
        )

    def hash_segment(count: Column) -> Column:
        segment = call_function("substring_index", col("line"), lit(" "), count)
        return xxhash64(count, segment)

    n_words = col("n_words")
    half_length = get_half_length(n_words)
    shorter_length = get_half_length(greatest(n_words - 1, lit(min_words)))
    extra_keys = _keys_if(
        shorter_length != half_length,
        array(hash_segment(shorter_length), hash_segment(-shorter_length)),
    )
    return _keys_if(
        n_words >= min_words,
        concat(
            array(hash_segment(half_length), hash_segment(-half_length)), extra_keys
        ),
    )


def _filter_shared_segments(unique_lines: DataFrame, workspace: Workspace) -> DataFrame:
    return _filter_duplicate_keys(
        unique_lines.select(*_PLACE, explode("segments").alias("segment")),
        "segment",
        workspace,
    )


def _filter_duplicate_keys(df: DataFrame, key: str, workspace: Workspace) -> DataFrame:
    """Keep the rows whose `key` value occurs more than once."""
    duplicate_keys = workspace.store(
        df.groupBy(key).count().where("count > 1").select(key)
    )
    return df.join(duplicate_keys, key, "left_semi")


def _collect_line_numbers(lines: DataFrame) -> DataFrame:
    return lines.groupBy("doc_id", "text_hash").agg(
        collect_set("line_no").alias("line_nos")
    )


def _join_line_numbers(docs: DataFrame, line_numbers: DataFrame, how: str) -> DataFrame:
    """Attach line numbers with a shuffle hash join built on the narrow side to avoid sorting text."""
    join_condition = [
        docs["doc_id"] == line_numbers["doc_id"],
        xxhash64(docs["text"]) == line_numbers["text_hash"],
    ]
    joined = docs.join(line_numbers.hint("shuffle_hash"), join_condition, how)
    return joined.drop(line_numbers["doc_id"], line_numbers["text_hash"])


def _with_line_texts(candidates: DataFrame, docs: DataFrame) -> DataFrame:
    """Look up the text of each candidate line, returning distinct (place, line) rows."""

    def select_lines(lines: Column) -> Column:
        texts = transform("line_nos", lambda line_no: lines[line_no])
        return arrays_zip(col("line_nos").alias("line_no"), texts.alias("line"))

    joined = _join_line_numbers(docs.select("doc_id", "text"), candidates, "inner")
    candidate_lines = joined.withColumn("text_hash", xxhash64("text")).select(
        "doc_id", "text_hash", inline(let(_split_lines(col("text")), select_lines))
    )
    return candidate_lines.select(struct(*_PLACE).alias("place"), "line").distinct()


def _find_char_near_duplicates(
    lines: DataFrame, max_edits: int, workspace: Workspace
) -> DataFrame:
    """Return the positions of lines within `max_edits` character edits of an earlier line.

    Lines that share a key differ only at its gaps, so the alphabet size bounds the rows per key.
    """
    first_position = F.min("place").over(Window.partitionBy("key"))
    pairs = (
        _neighbourhood(lines, max_edits, workspace)
        .withColumn("earlier_place", first_position)
        .where("earlier_place < place")
        .groupBy("place", "earlier_place")
        .agg(F.min(struct("head", "tail")).alias("untouched"))
    )
    earlier_lines = lines.toDF("earlier_place", "earlier_line")
    prefix_length = col("untouched.head")
    suffix_length = col("untouched.tail")

    def get_affixes(line_col: str) -> Column:
        return struct(left(line_col, prefix_length), right(line_col, suffix_length))

    def strip_affixes(line_col: str) -> Column:
        return substr(
            line_col,
            prefix_length + 1,
            F.length(line_col) - prefix_length - suffix_length,
        )

    # Strip the common prefix and suffix: they don't affect the distance and `levenshtein` is O(n^2).
    is_near_duplicate = (
        levenshtein(strip_affixes("line"), strip_affixes("earlier_line"), max_edits)
        >= 0
    )
    is_near_duplicate &= get_affixes("line") == get_affixes("earlier_line")
    with_texts = pairs.join(lines, "place").join(earlier_lines, "earlier_place")
    return with_texts.where(is_near_duplicate).select("place.*")


def _find_word_near_duplicates(
    lines: DataFrame, min_words: int, workspace: Workspace
) -> DataFrame:
    """Return the positions of lines that differ from an earlier line by one word.

    The number of lines per key is unbounded, so the earliest is pre-aggregated before the shuffle.
    """
    tokenized = lines.select("place", split("line", " ").alias("words"))
    keys = _filter_duplicate_keys(
        workspace.store(_word_neighbourhood(lines, min_words, workspace)),
        "key",
        workspace,
    )
    pairs = (
        keys.join(keys.groupBy("key").agg(F.min("place").alias("earlier_place")), "key")
        .where("earlier_place < place")
        .groupBy("place", "earlier_place")
        .agg(F.min(struct("head", "tail")).alias("untouched"))
    )
    prefix_length = col("untouched.head")
    suffix_length = col("untouched.tail")

    def get_affixes(words_col: str) -> Column:
        return concat(
            F.slice(words_col, 1, prefix_length),
            F.slice(reverse(words_col), 1, suffix_length),
        )

    is_near_duplicate = (
        greatest(size("words"), size("earlier_words"))
        <= prefix_length + suffix_length + 1
    )
    is_near_duplicate &= get_affixes("words") == get_affixes("earlier_words")
    earlier_lines = tokenized.toDF("earlier_place", "earlier_words")
    with_words = pairs.join(tokenized, "place").join(earlier_lines, "earlier_place")
    return with_words.where(is_near_duplicate).select("place.*")


def _word_neighbourhood(
    lines: DataFrame, min_words: int, workspace: Workspace
) -> DataFrame:
    """Generate keys for a gap of zero or one word, with the word counts before and after it."""
    words = split("line", " ")
    eligible_lines = lines.where(size(array_remove(words, "")) >= min_words)
    variant_columns = {"variant": concat("line", lit(" ")), "length": size(words)}
    return _last_gap_keys(
        _init_variants(eligible_lines).withColumns(variant_columns), _WORD, workspace
    )


def _neighbourhood(lines: DataFrame, n_gaps: int, workspace: Workspace) -> DataFrame:
    """Generate keys for `n_gaps` gaps, with character counts before the first and after the last."""
    variants = _init_variants(lines)
    for _ in range(n_gaps - 1):
        variants = _expand_variants(variants)
    return _last_gap_keys(
        variants.withColumn("length", F.length("variant")), _CHARACTER, workspace
    )


def _init_variants(lines: DataFrame) -> DataFrame:
    return lines.selectExpr(
        "*", "line AS variant", "array(0) AS gaps", "0L AS deletions"
    )


def _expand_variants(variants: DataFrame) -> DataFrame:
    """Generate all variants with one more gap, at or after the previous gap.

    `gaps` starts with a sentinel 0. `deletions` is a bitmask with one bit per gap, set if a
    character was deleted there.
    """
    gap = explode(sequence(element_at("gaps", -1), F.length("variant")))
    choices = array_distinct(array("variant", _delete_char(col("variant"), col("gap"))))
    with_gap = variants.withColumn("gap", gap)
    return with_gap.select(
        "*", posexplode(choices).alias("n_deleted", "choice")
    ).select(
        "place",
        col("choice").alias("variant"),
        array_append("gaps", col("gap")).alias("gaps"),
        (2 * col("deletions") + col("n_deleted")).alias("deletions"),
    )


def _last_gap_keys(
    variants: DataFrame, unit: _EditUnit, workspace: Workspace
) -> DataFrame:
    """Generate keys for the final gap, deleting zero or one unit, in blocks with a shared context.

    Equal keys imply equal context hashes (`frame`), so skipping unique contexts loses no matches.
    """
    contexts = workspace.store(_hash_block_contexts(variants, unit))
    contexts = contexts.select("*", posexplode("frames").alias("n_deleted", "frame"))
    start = col("start")
    offset = col("offset")
    n_deleted = col("n_deleted")
    length = col("length") - n_deleted
    gap = start + offset
    offsets = sequence(lit(0), least(length - start, lit(unit.per_block - 1)))
    prefix = unit.cut(col("reach"), lit(1), offset)
    suffix = unit.cut(col("reach"), offset + n_deleted + 1, unit.per_block - offset)
    return (
        _filter_duplicate_keys(contexts.where(start <= length), "frame", workspace)
        .withColumn("offset", explode(offsets))
        .where(gap >= element_at("gaps", -1))
        .select(
            "place",
            xxhash64("frame", offset, prefix, suffix).alias("key"),
            array_append("gaps", gap)[1].alias("head"),
            (length - gap).alias("tail"),
        )
    )


def _hash_block_contexts(variants: DataFrame, unit: _EditUnit) -> DataFrame:
    """Split each variant into blocks and hash the text surrounding each block.

    Each row has the block's `start`, its text plus one more unit (`reach`), and its context hashes
    for zero and one deletions (`frames`). A context hash is built from the XOR of the other blocks'
    hashes. A deletion leaves preceding blocks unchanged and shifts following blocks by one unit, so
    cumulative XORs give all context hashes in time linear in the line length.
    """
    first_unit_pattern = f"(?s)^{unit.pattern}"
    # Append an empty block to allow a gap at the end of the line.
    block_pairs = arrays_zip(
        array_append(_split_blocks(col("variant"), unit), "").alias("own"),
        _split_blocks(regexp_replace("variant", first_unit_pattern, ""), unit).alias(
            "shifted"
        ),
    )
    variant_key = ["place", "gaps", "deletions"]
    blocks = variants.select(
        *variant_key, "length", posexplode(block_pairs).alias("block_no", "cut")
    )
    block_no = col("block_no")
    unshifted = col("cut.own")
    shifted = ifnull("cut.shifted", lit(""))
    start = block_no * unit.per_block
    length = col("length")
    block_window = Window.partitionBy(*variant_key).orderBy(block_no)

    def cumulative_xor(window_end: int, block: Column) -> Column:
        window = block_window.rowsBetween(Window.unboundedPreceding, window_end)
        return coalesce(bit_xor(_block_hash(block, block_no)).over(window), lit(0))

    def hash_context(n_deleted: int, suffix_block: Column) -> Column:
        suffix_hash = cumulative_xor(
            Window.unboundedFollowing, suffix_block
        ).bitwiseXOR(cumulative_xor(0, suffix_block))
        return xxhash64(
            cumulative_xor(-1, unshifted),
            suffix_hash,
            block_no,
            length - n_deleted,
            "gaps",
        )

    return blocks.where(start <= length).select(
        "place",
        "gaps",
        "length",
        start.alias("start"),
        concat(regexp_extract(unshifted, first_unit_pattern, 0), shifted).alias(
            "reach"
        ),
        array(hash_context(0, unshifted), hash_context(1, shifted)).alias("frames"),
    )


def _delete_char(text: Column, position: Column) -> Column:
    return overlay(text, lit(""), position + 1, lit(1))


def _split_blocks(text: Column, unit: _EditUnit) -> Column:
    return regexp_extract_all(text, lit(f"(?s){unit.pattern}{{1,{unit.per_block}}}"), 0)


def _block_hash(block: Column, block_no: Column) -> Column:
    """Hash a block. Empty blocks hash to 0, so one emptied by a deletion equals a missing block."""
    return xxhash64(block_no, block).bitwiseXOR(xxhash64(block_no, lit("")))


def _rewrite_documents(docs: DataFrame, retained_lines: DataFrame) -> DataFrame:
    retained_line_nos = coalesce(retained_lines["line_nos"], array().cast("array<int>"))

    def build_result(lines: Column, blank_line_nos: Column) -> Column:
        output_lines = transform(
            sort_array(concat(blank_line_nos, retained_line_nos)), lambda i: lines[i]
        )
        n_lines = coalesce(array_size(lines) - array_size(blank_line_nos), lit(0)).cast(
            "long"
        )
        return struct(
            array_join(output_lines, "\n").alias("text"),
            n_lines.alias("n_lines"),
            (n_lines - size(retained_line_nos)).alias("n_removed"),
        )

    def rewrite_lines(lines: Column) -> Column:
        blank_line_nos = array_compact(
            transform(lines, lambda line, i: when(_is_blank(line), i))
        )
        return let(blank_line_nos, lambda line_nos: build_result(lines, line_nos))

    joined = _join_line_numbers(docs, retained_lines, "left")
    result = let(_split_lines(docs["text"]), rewrite_lines)
    return with_struct_fields(joined, result, ["text", "n_lines", "n_removed"]).drop(
        retained_lines["line_nos"]
    )
