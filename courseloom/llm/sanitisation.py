"""Information-theoretic sanitisation of personal data, using only Spark SQL functions.

Masking an identifier is not enough if it can be inferred from other words. Following Sánchez and
Batet (2016), a term's disclosure risk for a protected entity is their pointwise mutual information
(PMI), normalised by the entity's information content:

    disclosure = log(P(entity | term) / P(entity)) / -log P(entity)

It is 0 for an uninformative term and 1 for a term that occurs only with the entity. All
probabilities are fractions of the documents in the whole corpus. The entities are the identifiers
detected by `identifiers`. A term and an entity co-occur in every document that contains both, at
any distance. Their co-occurrence count is at most the entity's document frequency, so a much more
frequent term cannot reach the threshold. Such terms are pruned before pairs are counted, which does
not affect the result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courseloom.llm import identifiers
from courseloom.llm.documents import deduplicate_by_id, write_staging_table, texts
from courseloom.operators.joins import skew_join, tiled_join

GENERALISED, REMOVED = "generalised", "removed"
SPAN_KINDS = (*identifiers.IDENTIFIER_PATTERNS, GENERALISED, REMOVED)

# A term is generalised to its prefix plus "*", which represents all terms with that prefix.
GENERALISED_PREFIX_LENGTH = 3

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_CHUNK_SIZE = 512

# The frequencies of short, common terms are broadcast so they can be pruned without a shuffle.
# These limits only bound the broadcast size; they never affect what is masked.
_MAX_BROADCAST_TERMS = 200_000
_BROADCAST_TERM_BYTES = 32


def sanitise(
    docs: DataFrame, max_disclosure: float = 0.95, min_support: int = 1
) -> DataFrame:
    """Mask identifiers and any terms whose disclosure risk is at least `max_disclosure`.

    A term is evaluated only if it co-occurs with the entity in at least `min_support` documents. It
    is generalised if its generalisation is below the threshold and removed otherwise, throughout
    each document where they co-occur. A word fully inside an identifier needs no separate mask, and
    one that partially overlaps is never generalised. Documents without identifiers are unchanged.

    Returns doc_id, text (sanitised) and spans: the kind, start and end of each masked span, in code
    points of the input, sorted by start and then in SPAN_KINDS order. A null text is treated as
    empty. Rows with a null id are dropped, rows are deduplicated by id, other columns are ignored,
    and empty input gives an empty result.
    """
    corpus = deduplicate_by_id(texts(docs))
    candidate_docs = write_staging_table(
        corpus.filter(identifiers.may_contain_identifier(F.col("text"))), "suspects"
    )
    identifier_spans = write_staging_table(
        identifiers.find_identifier_spans(candidate_docs), "identifiers"
    )
    identifier_masks = identifier_spans.withColumn(
        "mask", F.format_string("[%s]", F.upper("kind"))
    )
    word_masks = _find_disclosing_words(
        corpus, candidate_docs, identifier_spans, max_disclosure, min_support
    )
    columns = ["doc_id", "kind", "start", "end", "mask"]
    return _apply_masks(
        corpus, identifier_masks.select(columns).union(word_masks.select(columns))
    )


def _find_disclosing_words(
    corpus: DataFrame,
    candidate_docs: DataFrame,
    identifier_spans: DataFrame,
    max_disclosure: float,
    min_support: int,
) -> DataFrame:
    information_content = F.log(F.lit(corpus.count()) / F.col("entity_docs"))
    pmi = information_content + F.log(F.col("joint_docs") / F.col("term_docs"))
    # Upper bound on a risky term's document frequency, plus one to allow for rounding error.
    max_doc_freq = (
        F.col("entity_docs") * F.exp((1 - max_disclosure) * information_content) + 1
    )
    entities = write_staging_table(
        _frequent_entities(identifier_spans, min_support).withColumn(
            "ceiling", max_doc_freq
        ),
        "entities",
    )
    cooccurrences = write_staging_table(
        _entity_term_cooccurrences(corpus, candidate_docs, entities, min_support),
        "context",
    )

    risky_terms = (
        cooccurrences.groupBy("entity", "entity_docs", "term", "term_docs")
        .agg(F.count_distinct("doc_id").alias("joint_docs"))
        .filter(F.col("joint_docs") >= min_support)
        .filter(F.try_divide(pmi, information_content) >= max_disclosure)
        .select("entity", "term")
    )
    flagged_words = write_staging_table(
        skew_join(
            cooccurrences,
            write_staging_table(risky_terms, "risky-terms"),
            ["entity", "term"],
            "left_semi",
        )
        .groupBy("doc_id", "word")
        .agg(F.max(F.col("term") == _generalise(F.col("word"))).alias("too_telling")),
        "verdicts",
    )
    flagged_docs = candidate_docs.join(flagged_words, "doc_id", "left_semi")
    term_matches = identifiers.find_matches(_TERM_PATTERN).alias("found")
    term_spans = identifiers.explode_match_spans(
        flagged_docs.select("doc_id", term_matches)
    )
    words = term_spans.select("doc_id", F.lower("match").alias("word"), "start", "end")
    should_remove = (
        F.col("too_telling")
        | F.col("overlaps")
        | (F.length("word") <= GENERALISED_PREFIX_LENGTH)
    )
    return _filter_unmasked_words(
        write_staging_table(words, "words").join(flagged_words, ["doc_id", "word"]),
        identifier_spans,
    ).withColumns(
        {
            "kind": F.when(should_remove, REMOVED).otherwise(GENERALISED),
            "mask": F.when(should_remove, "[REMOVED]").otherwise(
                _generalise(F.col("word"))
            ),
        }
    )


def _generalise(word: Column) -> Column:
    return F.concat(F.substring(word, 1, GENERALISED_PREFIX_LENGTH), F.lit("*"))


def _frequent_entities(identifier_spans: DataFrame, min_support: int) -> DataFrame:
    """Return each document's entities whose document frequency `entity_docs` meets `min_support`.

    Entities that occur in exactly the same documents have the same disclosure risk for any term.
    `entity` is therefore a hash of the document set, so a long list of addresses is joined to its
    words only once.
    """
    is_numeric = F.col("kind").isin("card", "phone")
    normalised = F.when(
        is_numeric, identifiers.extract_digits(F.col("match"))
    ).otherwise(F.lower("match"))
    mentions = identifier_spans.select(
        "doc_id", F.xxhash64("kind", normalised).alias("identifier")
    ).distinct()
    doc_freqs = mentions.groupBy("identifier").agg(
        F.bit_xor(F.xxhash64("doc_id")).alias("entity"),
        F.count("*").alias("entity_docs"),
    )
    frequent = doc_freqs.filter(F.col("entity_docs") >= min_support)
    return skew_join(mentions, frequent, "identifier").drop("identifier").distinct()


def _entity_term_cooccurrences(
    corpus: DataFrame, candidate_docs: DataFrame, entities: DataFrame, min_support: int
) -> DataFrame:
    """Return a row for each document, entity, word and `term` (the word or its generalisation).

    `term_docs` is the term's document frequency in the corpus. Rows where it exceeds the entity's
    `ceiling` are pruned.
    """
    distinct_tokens = F.array_distinct(
        F.regexp_extract_all("text", F.lit(_TERM_PATTERN), 0)
    )
    words = F.transform(distinct_tokens, lambda word: F.lower(word))
    doc_freqs = write_staging_table(
        corpus.select(words.alias("words"))
        .select(
            F.explode(F.array_union("words", F.transform("words", _generalise))).alias(
                "term"
            )
        )
        .groupBy("term")
        .agg(F.count("*").alias("term_docs"))
        .filter(F.col("term_docs") >= min_support),
        "term-holders",
    )
    short_terms = doc_freqs.filter(F.octet_length("term") <= _BROADCAST_TERM_BYTES)
    common_terms = short_terms.orderBy(F.desc("term_docs"), "term").limit(
        _MAX_BROADCAST_TERMS
    )
    candidate_terms = write_staging_table(
        candidate_docs.join(
            entities.groupBy("doc_id").agg(F.max("ceiling").alias("ceiling")), "doc_id"
        )
        .select("doc_id", "ceiling", F.explode(words).alias("word"))
        .withColumn("term", F.explode(F.array("word", _generalise(F.col("word")))))
        .join(
            F.broadcast(write_staging_table(common_terms, "common-terms")),
            "term",
            "left",
        )
        .filter("term_docs IS NULL OR term_docs <= ceiling")
        .select("doc_id", "word", "term"),
        "candidates",
    )
    terms_with_freqs = write_staging_table(
        skew_join(candidate_terms, doc_freqs, "term"), "counted"
    )
    pairs = tiled_join(terms_with_freqs, entities, "doc_id", ["doc_id", "term"])
    return pairs.filter("term_docs <= ceiling").drop("ceiling")


def _filter_unmasked_words(words: DataFrame, identifier_spans: DataFrame) -> DataFrame:
    """Drop `words` fully covered by an identifier, and flag partial overlaps in `overlaps`."""
    spans = words.unionByName(
        identifier_spans.select("doc_id", "start", "end"), allowMissingColumns=True
    )
    doc_window = Window.partitionBy("doc_id")
    is_identifier = F.isnull("word")
    masked_end = F.max(F.when(is_identifier, F.col("end"))).over(
        doc_window.orderBy("start")
    )
    next_start = F.min(F.when(is_identifier, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    return (
        spans.withColumn("hidden_to", F.coalesce(masked_end, F.lit(0)))
        .withColumn("next_start", F.coalesce(next_start, "end"))
        .filter("word IS NOT NULL AND end > hidden_to")
        .withColumn("overlaps", F.expr("start < hidden_to OR end > next_start"))
    )


def _apply_masks(corpus: DataFrame, spans: DataFrame) -> DataFrame:
    """Replace each span with its mask. `hidden_to` is the running maximum of the span ends."""
    kind_rank = F.array_position(F.array(*map(F.lit, SPAN_KINDS)), F.col("kind"))
    running_window = Window.partitionBy("doc_id").orderBy("start", kind_rank)
    span = F.struct("kind", "start", "end", "mask", "hidden_to").alias("span")
    spans_by_doc = (
        spans.withColumn("hidden_to", F.max("end").over(running_window))
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", kind_rank, span)))[
                "span"
            ].alias("spans")
        )
    )

    def get_previous_end(index: Column) -> Column:
        return F.coalesce(F.get("spans", index - 1)["hidden_to"], F.lit(0))

    def render_segment(span: Column, index: Column) -> Column:
        return F.concat(
            _chunked_substring(get_previous_end(index), span.start), span.mask
        )

    def to_output_span(span: Column) -> Column:
        return F.struct(
            *(span[field].alias(field) for field in ("kind", "start", "end"))
        )

    chunks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{_CHUNK_SIZE}}}+"), 0)
    suffix = _chunked_substring(get_previous_end(F.size("spans")), F.length("text"))
    masked_text = F.concat(
        F.array_join(F.transform("spans", render_segment), ""), suffix
    )
    return (
        corpus.join(spans_by_doc, "doc_id", "left")
        .withColumn("chunks", F.when(F.isnotnull("spans"), chunks))
        .select(
            "doc_id",
            F.nvl2("spans", masked_text, "text").alias("text"),
            F.coalesce(F.transform("spans", to_output_span), F.array()).alias("spans"),
        )
    )


def _chunked_substring(start: Column, end: Column) -> Column:
    """Extract text[start:end] from the `chunks` column.

    Calling `substr` on the full text would rescan it from the beginning each time.
    """
    chunk_indices = F.sequence(
        *(F.floor(offset / _CHUNK_SIZE).cast("int") for offset in (start, end))
    )
    chunk_text = F.array_join(
        F.transform(chunk_indices, lambda index: F.get("chunks", index)), ""
    )
    return F.substr(chunk_text, start % _CHUNK_SIZE + 1, end - start)
