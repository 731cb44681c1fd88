"""Redaction of PII and terms that could disclose it (based on Sánchez and Batet, 2016), using Spark expressions.

Each PII match is a protected entity c with information content -log p(c). A term t discloses part of that information,
measured by the pointwise mutual information (PMI) log(p(c, t) / (p(c) p(t))). Here p(c) and p(t) are the fractions of
texts containing each, and p(c, t) is the fraction containing both at any distance. A term that discloses too large a
fraction is generalised to a short prefix (its stem) if that is safe by the same measure, and is removed otherwise.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    lower,
    regexp_extract_all,
    repeat,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_divide,
    unhex,
    upper,
    when,
    xxhash64,
    zeroifnull,
)

from tellerline.llm.corpus import Corpus, write_checkpoint, checkpoint_and_cleanup
from tellerline.llm.expressions import (
    bind_once,
    find_regex_matches,
    replace_spans,
    with_column_once,
)
from tellerline.llm.identifiers import PII_TYPES, find_pii
from tellerline.operators.skew import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    skew_aware_join,
)

SPAN_KINDS = (*(pii_type.kind for pii_type in PII_TYPES), "generalised", "removed")

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Sentinel form added to every text, so its count equals the total number of texts.
_WILDCARD = ""
# Entities are keyed by the number of texts they occur in and a 128-bit digest of those texts.
_ENTITY_KEY_COLUMNS = ["entity_texts", "digest_low", "digest_high"]


@dataclass(frozen=True)
class DisclosureRules:
    """Criteria for deciding whether a term discloses an entity."""

    # Redact a term if it discloses at least this fraction of an entity's information content.
    threshold: float = 0.9
    # Minimum number of distinct texts where the term and entity co-occur. A rare name can identify someone in just one.
    min_texts: int = 1
    # Number of leading characters kept when a term is generalised.
    stem_length: int = 3


def sanitise(docs: DataFrame, rules: DisclosureRules = DisclosureRules()) -> DataFrame:
    """Return each input row with its sanitised `text` and the redacted `spans`.

    Each span has a `kind` from `SPAN_KINDS` and `start` and `end` code point offsets into the input; spans are ordered
    by kind and start. PII and removed terms are replaced with a placeholder such as [EMAIL], and generalised terms with
    their stem and an asterisk. A term is redacted throughout every text that also contains an entity it discloses.

    Texts without PII, including null and empty ones, are unchanged, and long texts are not truncated. Ids are not used,
    so they may be null or duplicated. Rows with identical text count as one text and get the same result. Other columns
    pass through unless an output column has the same name. Empty input produces empty output.
    """
    corpus, text = Corpus(docs), col("text")
    terms_to_redact = checkpoint_and_cleanup(
        docs.sparkSession,
        lambda: _find_terms_to_redact(corpus.rows.select(text), rules),
        "disclosure",
    )
    tagged_df = with_column_once(corpus.rows, "entities", find_pii(text))

    # Join only the texts that contain PII.
    pii_df = skew_aware_join(
        tagged_df.filter(size("entities") > 0).withColumn("content", _content_hash()),
        terms_to_redact,
        ["content"],
    )
    pii_df = pii_df.withColumn(
        "hidden", sort_array(concat("entities", coalesce("terms", array())))
    )
    redacted_text = replace_spans(
        text, col("hidden"), lambda span, _: _placeholder(span)
    )
    redacted_df = corpus.result(
        pii_df, text=redacted_text, spans=_order_spans_by_kind(col("hidden"))
    )
    unchanged_df = corpus.result(
        tagged_df.filter(size("entities") == 0),
        text=text,
        spans=_order_spans_by_kind(col("entities")),
    )
    return redacted_df.union(unchanged_df)


def _find_terms_to_redact(texts: DataFrame, rules: DisclosureRules) -> DataFrame:
    """Return the `terms` to redact per text, keyed by `content` hash. A generalised term's `value` is its stem."""
    tagged_df = with_column_once(
        texts.filter(isnotnull("text")), "entities", find_pii(col("text"))
    )
    pii_df = write_checkpoint(
        tagged_df.filter(size("entities") > 0)
        .distinct()
        .withColumn("content", _content_hash()),
        "carriers",
    )
    disclosing_forms = write_checkpoint(
        _find_disclosing_forms(
            pii_df, _count_form_frequencies(tagged_df.distinct(), rules), rules
        ),
        "hidden-forms",
    )

    affected_df = pii_df.join(disclosing_forms, "content", "left_semi")
    terms = affected_df.select(
        "content", explode(_extract_terms()).alias("term")
    ).withColumn("form", col("term.value"))
    terms = terms.join(disclosing_forms, ["content", "form"]).withColumn(
        "form", _stem(col("form"), rules)
    )
    flagged_terms = terms.join(
        disclosing_forms.withColumn("discloses", lit(True)), ["content", "form"], "left"
    )
    is_safe_stem = isnotnull("form") & isnull("discloses")
    kind = when(is_safe_stem, "generalised").otherwise("removed")
    span = col("term").withField("value", col("form")).withField("kind", kind)
    return flagged_terms.groupBy("content").agg(collect_list(span).alias("terms"))


def _count_form_frequencies(tagged_df: DataFrame, rules: DisclosureRules) -> DataFrame:
    """Compute the document frequency of each form (a term or stem), dropping those below `rules.min_texts`."""
    forms = tagged_df.select(explode(_extract_forms(rules)).alias("form"))
    counts = forms.groupBy("form").agg(count("*").alias("form_texts"))
    return write_checkpoint(
        counts.filter(col("form_texts") >= rules.min_texts), "form-counts"
    )


def _find_disclosing_forms(
    pii_df: DataFrame, form_counts: DataFrame, rules: DisclosureRules
) -> DataFrame:
    """Return a (`content`, `form`) row for each form that discloses an entity in the same text.

    The co-occurrence count of such a pair is at least 1 and at most the smaller of the two document frequencies. If
    both bounds give the same result, no exact count is needed, so only the remaining pairs are generated and counted.
    """
    form_texts = col("form_texts")
    entity_texts = col("entity_texts")
    is_total = col("form") == _WILDCARD
    totals = form_counts.agg(
        F.sum(when(is_total, form_texts)), F.sum(form_texts)
    ).first()
    num_texts, num_occurrences = (float(total or 0) for total in totals)
    inverse_freq = num_texts / entity_texts

    def discloses(cooccurrences: Column) -> Column:
        disclosure_ratio = try_divide(
            log(cooccurrences / form_texts * inverse_freq), log(inverse_freq)
        )
        return (cooccurrences >= rules.min_texts) & (
            disclosure_ratio >= rules.threshold
        )

    # An entity that occurs in every text has zero information content.
    entities = write_checkpoint(
        _get_entities_by_text(pii_df).filter(entity_texts < num_texts), "entities"
    )
    # Forms with a higher document frequency than this cannot reach the threshold. Add 1 to allow for rounding error.
    max_form_texts = entity_texts * F.pow(inverse_freq, 1 - rules.threshold) + 1
    bounds = entities.groupBy("content").agg(
        F.max(max_form_texts).alias("reach"), F.min(entity_texts).alias("entity_texts")
    )
    forms = pii_df.join(bounds, "content").select(
        *bounds.columns, explode(_extract_forms(rules)).alias("form")
    )
    # A few frequent forms account for most rows, so filter them out before the shuffle.
    frequent_forms = broadcast_if_small(
        form_counts.filter(form_texts > num_occurrences / MAX_BROADCAST_ROWS)
    )
    within_bound = zeroifnull(form_texts) <= col("reach")
    forms = (
        skew_aware_join(forms.filter(~is_total), frequent_forms, ["form"])
        .filter(within_bound)
        .drop("form_texts")
    )
    candidates = write_checkpoint(
        skew_aware_join(forms, form_counts, ["form"], "inner")
        .filter(within_bound)
        .drop("reach"),
        "candidates",
    )

    # If a single co-occurrence discloses any entity in a text, it also discloses the rarest, so check only that one.
    always_disclosing = candidates.filter(discloses(lit(1)))
    repeated_forms = candidates.filter(form_texts > 1).drop("entity_texts")
    pairs = skew_aware_join(
        repeated_forms, entities.filter(entity_texts > 1), ["content"], "inner"
    )
    pairs = pairs.filter(
        discloses(least(form_texts, entity_texts)) & ~discloses(lit(1))
    )
    pair_counts = pairs.groupBy(*_ENTITY_KEY_COLUMNS, "form", "form_texts").count()
    disclosing_pairs = write_checkpoint(
        pair_counts.filter(discloses(col("count"))).select(
            *_ENTITY_KEY_COLUMNS, "form"
        ),
        "risky-pairs",
    )
    disclosing_by_count = skew_aware_join(
        pairs, disclosing_pairs, disclosing_pairs.columns, "left_semi"
    )
    return (
        always_disclosing.select("content", "form")
        .union(disclosing_by_count.select("content", "form"))
        .distinct()
    )


def _get_entities_by_text(pii_df: DataFrame) -> DataFrame:
    """Return one row per text `content` hash and entity key.

    Entities that occur in exactly the same texts (e.g. across versions of an address list) give identical disclosure
    results, so they are deduplicated.
    """
    entity_ids = transform(
        "entities", lambda entity: concat_ws(":", entity["kind"], entity["value"])
    )
    mentions = pii_df.select(
        "content", explode(array_distinct(entity_ids)).alias("entity")
    )
    digest_cols = (
        bit_xor(xxhash64(lit(name), "content")).alias(name)
        for name in _ENTITY_KEY_COLUMNS[1:]
    )
    entity_keys = mentions.groupBy("entity").agg(
        count("*").alias("entity_texts"), *digest_cols
    )
    return (
        skew_aware_join(mentions, entity_keys, ["entity"], "inner")
        .drop("entity")
        .distinct()
    )


def _content_hash() -> Column:
    return unhex(sha2("text", 256))


def _mask_entities() -> Column:
    """Replace the entities in the text with spaces. Entities are ASCII, so all offsets are preserved."""
    masked_text = replace_spans(
        col("text"), col("entities"), lambda _, length: repeat(lit(" "), length)
    )
    return when(size("entities") > 0, masked_text).otherwise(col("text"))


def _extract_terms() -> Column:
    def to_term_span(match: Column) -> Column:
        return match.withField("value", lower(match["value"])).withField(
            "kind", lit("term")
        )

    return transform(
        bind_once(
            _mask_entities(), lambda text: find_regex_matches(text, _TERM_PATTERN)
        ),
        to_term_span,
    )


def _stem(term: Column, rules: DisclosureRules) -> Column:
    """Return the term's prefix followed by an asterisk, or null if the term is too short to generalise."""
    return when(
        F.length(term) > rules.stem_length,
        concat(substring(term, 1, rules.stem_length), lit("*")),
    )


def _extract_forms(rules: DisclosureRules) -> Column:
    def add_stems(bound_terms: Column) -> Column:
        stems = array_compact(transform(bound_terms, lambda term: _stem(term, rules)))
        return array_distinct(concat(bound_terms, stems, array(lit(_WILDCARD))))

    terms = transform(
        array_distinct(regexp_extract_all(_mask_entities(), lit(_TERM_PATTERN), 0)),
        lambda term: lower(term),
    )
    return bind_once(terms, add_stems)


def _placeholder(span: Column) -> Column:
    label = concat(lit("["), upper(span["kind"]), lit("]"))
    return when(span["kind"] == "generalised", span["value"]).otherwise(label)


def _order_spans_by_kind(spans: Column) -> Column:
    def filter_by_kind(kind: str) -> Column:
        return F.filter(spans, lambda span: span["kind"] == kind)

    fields = ("kind", "start", "end")
    return transform(
        concat(*map(filter_by_kind, SPAN_KINDS)),
        lambda span: struct(*(span[f].alias(f) for f in fields)),
    )
