"""Detect benchmark items in a corpus, even when their numbers, names or units have been changed.

Both sides are normalised to templates that replace these tokens with typed placeholders. Sliding
windows over the templates are joined by hash, and the matches between a document and an item at the
same offset form an alignment. An alignment is a leak if it is long enough and fills the item's slots
consistently: "Ann has 3 pens ... Ann" may become "Bob has 7 pens ... Bob", but not "Bob ... Eve".
Text with multi-word values, such as "Mary Ann" or "twenty-five", is tokenised a second time with
one token per value, so that a longer value doesn't shift the rest of the template.
A template that is mostly placeholders would match any numeric table, so it only counts in an
alignment with an anchor: a window that is at least half literal words, or that matches verbatim.

The implementation is pure Spark SQL. The corpus is scanned once, and windows are prefiltered with a
Bloom filter of the benchmark before the join. A window shared by many items, such as a boilerplate
instruction, is matched once, and only the resulting leaks are expanded to individual items.
A second scan is needed only if some items are shorter than a window.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    arrays_zip,
    bool_or,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    get,
    greatest,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
    zip_with,
)

from wardlight.llm.documents import join_documents, select_keyed_texts, text_or_empty
from wardlight.llm.joins import lookup, prefilter_rows
from wardlight.session import materialise

# Matches a word, number or unit symbol. Punctuation and whitespace are only delimiters.
TOKEN = r"[\p{L}\p{M}]++|[0-9]++(?:[.,][0-9]++)*+|[%$€£¥°]"
# Placeholder codes. All other tokens are encoded as the hash of their lowercase form.
NUMBER, UNIT, NAME = 1, 2, 3

NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
# Currency, percentage, length, mass, volume, time, speed and temperature units.
UNITS = """
    $ € £ ¥ dollar dollars cent cents euro euros yen % percent
    mm cm km meter meters metre metres kilometer kilometers kilometre kilometres centimeters centimetres
    inch inches foot feet ft yard yards mile miles
    mg kg gram grams kilogram kilograms ton tons ounce ounces oz pound pounds lb lbs
    ml liter liters litre litres gallon gallons cup cups pint pints
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph ° degree degrees celsius fahrenheit
""".split()
# Words that are often capitalised only because they start a sentence.
SENTENCE_OPENERS = """
    an the this that these those each every all some he she it we you they his her its their there
    and but or so if then when while after before because since as at by for from in of on to with
    how what which who why where is are was were do does did can find calculate compute solve let suppose given
""".split()


def _word_alternation_pattern(words: list[str]) -> str:
    """Build a case-insensitive regex matching any of ``words``. A prefix lookahead rejects most others early."""
    prefix_pattern = "".join(
        f"[{''.join(sorted(set(letters)))}]" for letters in zip(*words)
    )
    return rf"(?i:(?={prefix_pattern})(?:{'|'.join(words)}))(?![\p{{L}}\p{{M}}])"


_NUMERAL = r"[0-9]++(?:[.,:/][0-9]++)*+"
_WHOLE_NUMBER = rf"(?:{_NUMERAL}|{_word_alternation_pattern(NUMBER_WORDS)})(?: (?:{_word_alternation_pattern(NUMBER_WORDS)}|[0-9]++/[0-9]++))*+"
_NAME_WORD = rf"(?=\p{{Lu}}\p{{M}}*\p{{Ll}})(?!{_word_alternation_pattern(SENTENCE_OPENERS)})[\p{{L}}\p{{M}}]++"
# Like TOKEN, but matches a multi-part number or name as one token: "two hundred", "3 1/2", "4:30", "Jean Luc".
VALUE_TOKEN = rf"(?! )(?:{_WHOLE_NUMBER}|{_NAME_WORD}(?: {_NAME_WORD})*+|{TOKEN})"

# Long texts are split into overlapping segments to bound the row size processed per window.
SEGMENT_TOKENS = 512
# Windows that occur more often than this in the benchmark are common. Limits join fan-out without affecting results.
MOST_SHARERS = 32

_DOCUMENT = ["row_key", "doc_id", "reading"]
_ITEM = ["item_id", "item_key", "item_tokens"]
_MEMBER = [*_ITEM, "first_place"]


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int = 8,
    min_tokens: int = 13,
) -> DataFrame:
    """Return one row per distinct document (``row_key``, ``doc_id``) and ``item_id`` that leaked into it.

    Matching windows of ``window_size`` tokens must cover at least ``min_tokens`` of an item, or all of
    a shorter item. ``n_matched`` is the number of covered tokens, ``item_tokens`` is the item's length,
    and ``is_verbatim`` indicates whether enough tokens match exactly; verbatim matches skip the slot
    consistency check. Case and punctuation are ignored. Items shorter than ``window_size`` must match
    verbatim and in full. Texts without tokens, including null and empty ones, never match. Items with
    a duplicate or null ``item_id`` are matched separately but reported as one.
    """
    index = materialise(_build_window_index(benchmark, window_size)).withColumn(
        "is_quotable", lit(True)
    )
    windows = _sliding_windows(
        _tokenise_variants(select_keyed_texts(documents)),
        _DOCUMENT,
        window_size,
        lit(NAME),
    ).drop("codes", "is_anchor")
    prefiltered, _ = prefilter_rows(windows, index, "digest")
    candidates = materialise(prefiltered).distinct()
    min_matched = least("item_tokens", lit(min_tokens))

    rare, common = _split_by_seed_frequency(index, col("digest"))
    if common.isEmpty():
        leaks = _align_matches(
            lookup(candidates, index, "digest"), window_size, min_matched
        ).filter("is_leak")
    else:
        rare_ngrams, common_ngrams = _split_by_seed_frequency(
            common, xxhash64("digest", "item_words")
        )
        passages, members = _deduplicate_passages(
            rare_ngrams, common_ngrams, min_matched
        )
        seeds = rare.unionByName(rare_ngrams).unionByName(passages.filter("is_anchor"))
        matches = _matches(candidates, index.unionByName(passages.drop("seed")), seeds)
        leaks = _leaks_by_item(
            materialise(_align_matches(matches, window_size, min_matched)), members
        )

    short_items = _hash_full_items(benchmark).filter(
        col("item_tokens").between(1, window_size - 1)
    )
    if lengths := sorted(
        row.item_tokens
        for row in short_items.select("item_tokens").distinct().collect()
    ):
        exact_matches = _find_exact_matches(
            documents, materialise(short_items.distinct()), lengths
        )
        leaks = leaks.select(exact_matches.columns).union(exact_matches)
    longest_match = F.max(struct("n_matched", "item_tokens", "is_verbatim")).alias(
        "longest"
    )
    return (
        leaks.groupBy("row_key", "doc_id", "item_id")
        .agg(longest_match)
        .select("*", "longest.*")
        .drop("longest")
    )


def flag_contaminated(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` (leaked items) and ``n_matched`` (tokens) for every row."""
    totals = leaks.groupBy("row_key").agg(
        count("*").alias("n_items"), F.sum("n_matched").alias("n_matched")
    )
    joined = lookup(
        select_keyed_texts(documents).drop("text"),
        materialise(totals),
        "row_key",
        "left",
    )
    filled = joined.fillna(0, ["n_items", "n_matched"])
    return filled.selectExpr(
        "doc_id", "n_items > 0 AS contaminated", "n_items", "n_matched"
    )


def drop_contaminated(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop documents that contain a leak and return the rest unchanged."""
    contaminated_keys = materialise(leaks.select("row_key").distinct())
    return join_documents(documents, contaminated_keys, "left_anti").select(
        "document.*"
    )


def _matches(candidates: DataFrame, index: DataFrame, seeds: DataFrame) -> DataFrame:
    """Match document windows to item and passage windows using seed-and-extend.

    An item's seeds are its windows with a rare template or literal n-gram, which keeps join fan-out
    low. The remaining windows are then looked up at the positions implied by each seeded alignment.
    """
    probes = candidates.selectExpr(
        *_DOCUMENT, "place", "explode(array(digest, xxhash64(digest, words))) AS seed"
    )
    hits = lookup(
        probes, materialise(seeds.select("seed", "item_key", "item_place")), "seed"
    )
    alignments = hits.selectExpr(
        "row_key", "reading", "item_key", "place - item_place AS shift"
    ).distinct()
    expected_windows = lookup(alignments, index, "item_key").withColumn(
        "place", col("item_place") + col("shift")
    )
    return expected_windows.join(
        candidates.hint("merge"), ["row_key", "reading", "place", "digest"]
    )


def _align_matches(
    matches: DataFrame, window_size: int, min_matched: Column
) -> DataFrame:
    """Group matches into alignments by document, item and offset (``shift``), and add an ``is_leak`` flag."""

    def collect_distinct(arrays: Column) -> Column:
        return array_distinct(flatten(collect_list(arrays)))

    covered_positions = sequence("item_place", col("item_place") + window_size - 1)
    is_exact_match = col("is_quotable") & (col("words") == col("item_words"))
    substitutions = F.filter(
        arrays_zip("codes", "item_words", "words"),
        lambda token: _is_placeholder(token["codes"]),
    )
    # The collected lists are bounded: each alignment holds only a few values per item token.
    alignments = matches.groupBy(
        *_DOCUMENT, *_ITEM, (col("place") - col("item_place")).alias("shift")
    ).agg(
        size(collect_distinct(covered_positions)).alias("n_matched"),
        (
            size(collect_distinct(when(is_exact_match, covered_positions)))
            >= min_matched
        ).alias("is_verbatim"),
        collect_distinct(substitutions).alias("slots"),
        bool_or("is_anchor").alias("is_anchored"),
    )
    is_template_match = (
        col("is_anchored")
        & (col("n_matched") >= min_matched)
        & _is_consistent_substitution(col("slots"))
    )
    return alignments.withColumn(
        "is_leak", col("is_verbatim") | is_template_match
    ).drop("slots", "is_anchored")


def _leaks_by_item(alignments: DataFrame, members: DataFrame) -> DataFrame:
    """Filter alignments to leaks, expanding each passage-level leak to the passage's member items.

    A member's own alignment at the same offset takes precedence, because it covers more of the item.
    """
    leaks = alignments.filter("is_leak")
    item_leaks = lookup(
        leaks,
        members.selectExpr("passage_key AS item_key").distinct(),
        "item_key",
        "left_anti",
    )
    rekeyed = leaks.withColumn("passage_key", col("item_key")).drop(*_ITEM)
    expanded = lookup(rekeyed, members, "passage_key").withColumn(
        "shift", col("shift") - col("first_place")
    )
    inherited_leaks = expanded.join(
        alignments.hint("merge"),
        ["row_key", "reading", "item_key", "shift"],
        "left_anti",
    )
    return item_leaks.unionByName(inherited_leaks.select(item_leaks.columns))


def _split_by_seed_frequency(
    windows: DataFrame, seed: Column
) -> tuple[DataFrame, DataFrame]:
    """Add a ``seed`` column to the item windows and split them into (rare, common) by seed frequency."""
    keyed = windows.withColumn("seed", seed)
    common_seeds = materialise(
        keyed.groupBy("seed").count().filter(col("count") > MOST_SHARERS).select("seed")
    )
    return tuple(
        lookup(keyed, common_seeds, "seed", how) for how in ("left_anti", "left_semi")
    )


def _deduplicate_passages(
    rare_ngrams: DataFrame, common_ngrams: DataFrame, min_matched: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the windows of each distinct passage, in the item window schema, and the passage-to-item mapping.

    An item's passage consists of all its common windows, starting at ``first_place``. Member items
    share the same templates and common n-grams at the same relative offsets, and repeat values in the
    same slots, so any member can represent the group. Rare n-grams differ between members, so they
    don't count towards a verbatim match of the passage.
    """
    common = common_ngrams.unionByName(
        rare_ngrams.withColumn("is_quotable", lit(False))
    )
    values = F.filter("item_words", lambda _, i: _is_placeholder(col("codes")[i]))
    signature = xxhash64(
        "digest", "codes", "is_quotable", when(col("is_quotable"), col("item_words"))
    )
    sorted_windows = sort_array(
        collect_list(
            struct("item_place", signature.alias("form"), values.alias("values"))
        )
    )
    items = common.groupBy(*_ITEM).agg(
        sorted_windows.alias("windows"), F.min("item_place").alias("first_place")
    )
    relative_offsets = expr("transform(windows, own -> own.item_place - first_place)")
    repeat_pattern = transform("values", lambda value: array_position("values", value))
    passage_key = xxhash64(
        "windows.form", relative_offsets, repeat_pattern, min_matched
    ).alias("passage_key")
    members = materialise(
        items.withColumn("values", flatten("windows.values")).select(
            passage_key, *_MEMBER
        )
    )

    representatives = members.groupBy("passage_key").agg(
        F.min(struct("item_key", "first_place")).alias("first")
    )
    passages = common.join(
        representatives.select("passage_key", "first.*"), "item_key"
    ).withColumns(
        {
            "item_key": col("passage_key"),
            "item_place": expr("item_place - first_place"),
            "seed": col("digest"),
        }
    )
    return materialise(passages.select(common.columns)), members


def _hash_full_items(benchmark: DataFrame) -> DataFrame:
    """Return each item's token count and a ``digest`` of all its lowercased tokens."""
    words = transform(
        regexp_extract_all(text_or_empty(), lit(TOKEN), 0), lambda token: lower(token)
    )
    return benchmark.select(
        "item_id", size(words).alias("item_tokens"), xxhash64(words).alias("digest")
    )


def _find_exact_matches(
    documents: DataFrame, items: DataFrame, lengths: list[int]
) -> DataFrame:
    """Match entire items against document n-grams of the given ``lengths``."""
    tokenised = (
        select_keyed_texts(documents)
        .withColumn("all_tokens", regexp_extract_all("text", lit(TOKEN), 0))
        .drop("text")
    )
    ngrams = (
        _segments(tokenised, max(lengths))
        .withColumn("n_matched", explode(lit(lengths)))
        .filter("size(words) >= n_matched")
        .withColumn("start", expr("explode(sequence(1, size(words) - n_matched + 1))"))
        .selectExpr(
            "row_key",
            "doc_id",
            "n_matched",
            "xxhash64(slice(words, start, n_matched)) AS digest",
        )
    )
    prefiltered, _ = prefilter_rows(ngrams, items, "digest")
    matches = lookup(materialise(prefiltered.distinct()), items, "digest")
    return matches.drop("digest").withColumn("is_verbatim", lit(True))


def _build_window_index(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Index item windows in three variants: with all placeholders, with all except names, and with none.

    Name detection relies on capitalisation, so a copy with different casing may appear to have no names, or only names.
    """
    items = _tokenise_variants(
        benchmark.select("item_id", text_or_empty().alias("text"))
    ).select(
        "item_id",
        "all_tokens",
        xxhash64("item_id", "all_tokens").alias("item_key"),
        size("all_tokens").alias("item_tokens"),
        explode(lit([NAME, UNIT, 0])).alias("last_placeholder"),
    )
    windows = _sliding_windows(items, _ITEM, window_size, col("last_placeholder"))
    return windows.withColumnsRenamed(
        {"place": "item_place", "words": "item_words"}
    ).distinct()


def _tokenise_variants(rows: DataFrame) -> DataFrame:
    """Replace ``text`` with word-level ``all_tokens``, adding a value-level variant (``reading``) if it differs.

    The value-level variant moves currency symbols after the amount, consistent with other units.
    """
    normalised = regexp_replace(
        replace("text", lit("-"), lit(" ")), rf"([$€£¥])({_NUMERAL})", " $2$1"
    )
    word_tokens = regexp_extract_all("text", lit(TOKEN), 0)
    variants = array_distinct(
        array(word_tokens, regexp_extract_all(normalised, lit(VALUE_TOKEN), 0))
    )
    return rows.select("*", posexplode(variants).alias("reading", "all_tokens")).drop(
        "text"
    )


def _segments(tokenised: DataFrame, window_size: int) -> DataFrame:
    """Split ``all_tokens`` into segments of ``tokens`` and lowercased ``words``, overlapping so no window is cut."""
    starts = sequence(
        lit(1),
        greatest(size("all_tokens") - window_size + 1, lit(1)),
        lit(SEGMENT_TOKENS),
    )
    slices = transform(
        starts,
        lambda start: F.slice("all_tokens", start, SEGMENT_TOKENS + window_size - 1),
    )
    segments = tokenised.select("*", posexplode(slices).alias("segment", "tokens"))
    return segments.withColumn("words", transform("tokens", lambda token: lower(token)))


def _sliding_windows(
    tokenised: DataFrame,
    key_columns: list[str],
    window_size: int,
    max_placeholder: Column,
) -> DataFrame:
    """Return each window's position (``place``), ``digest``, lowercased ``words``, ``codes`` and ``is_anchor``.

    Only placeholder codes up to ``max_placeholder`` are applied. A window that is mostly placeholders
    is emitted twice: once hashed by its words, and once by its template, which is not an anchor.
    """
    segments = (
        _segments(tokenised, window_size)
        .filter(size("tokens") >= window_size)
        .withColumn(
            "codes",
            zip_with(
                "tokens",
                "words",
                lambda token, word: _code(token, word, max_placeholder),
            ),
        )
        .withColumn("start", explode(sequence(lit(0), size("codes") - window_size)))
    )
    start = col("start")
    words = F.slice("words", start + 1, window_size)
    codes = [get("codes", start + i) for i in range(window_size)]
    n_slots = reduce(add, (_is_placeholder(code).cast("int") for code in codes))
    is_dense = col("is_dense")
    is_template = col("is_template")
    variants = when(is_dense, lit([False, True])).otherwise(array(max_placeholder > 0))
    windows = segments.withColumn("is_dense", 2 * n_slots > window_size).withColumn(
        "is_template", explode(variants)
    )
    return windows.select(
        *key_columns,
        (col("segment") * SEGMENT_TOKENS + start).alias("place"),
        when(is_template, xxhash64(*codes)).otherwise(xxhash64(words)).alias("digest"),
        words.alias("words"),
        array(*codes).alias("codes"),
        (~(is_dense & is_template)).alias("is_anchor"),
    )


def _code(token: Column, word: Column, max_placeholder: Column) -> Column:
    is_number = ((token >= "0") & (token < ":")) | substring_index(word, " ", 1).isin(
        NUMBER_WORDS
    )
    is_name = (
        (token != word)
        & token.rlike(r"^\p{Lu}\p{M}*\p{Ll}")
        & ~word.isin(SENTENCE_OPENERS)
    )
    return (
        when((max_placeholder >= NUMBER) & is_number, NUMBER)
        .when((max_placeholder >= UNIT) & word.isin(UNITS), UNIT)
        .when((max_placeholder >= NAME) & is_name, NAME)
        .otherwise(xxhash64(word))
    )


def _is_placeholder(code: Column) -> Column:
    return (code >= NUMBER) & (code <= NAME)


def _is_consistent_substitution(slots: Column) -> Column:
    """Check that each item value maps to a single replacement and that no two names share a replacement."""
    names = F.filter(slots, lambda slot: slot["codes"] == NAME)
    return (size(array_distinct(slots["item_words"])) == size(slots)) & (
        size(array_distinct(names["words"])) == size(names)
    )
