r"""Remove lines whose template recurs across documents, such as footers, notices and "Posted by <*> on <*>".

Templates are mined with a fixed-depth parse tree, as in log parsing (He et al., "Drain", 2017):

1. Split each line on whitespace and mask obvious variables (ASCII tokens containing a digit, ``@`` or ``://``) with
   wildcards, unless that would mask the entire line.
2. Assign each line to a leaf of the tree by its token count and leading tokens.
3. Prune leaves with too few lines for any template to recur. This does not affect the result.
4. Compute each token's support: the number of distinct lines in the leaf with that token at that position. A line's
   template keeps its highest-support tokens, at least a ``similarity`` fraction of the line, and masks the rest.
5. Pick a representative line for each shared token, and cluster lines by their most frequent representative, the
   leader. A cluster's most frequent shared token at each position forms a consensus, a second template for the lines
   that match it. A line matches if at least a ``similarity`` fraction of its tokens agree by position.
6. Count documents per template, and assign each line its own recurring template with the highest document frequency.
   Compare lines without one against everything that recurs in their leaf: each consensus, each template's most
   frequent line, and each line that recurs verbatim. Assign the matching template with the highest document frequency.

Steps 4 to 6 replace Drain's sequential merging, so the result does not depend on line order. Tokens of a small leaf
are counted in the task that holds its lines, while those of a large leaf are distributed across all tasks, with the
same result. All steps use DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartferry.llm.columns import pack_rows, row_identity, unpack_rows
from cartferry.operators.skew import skew_join
from cartferry.runtime import materialize, materialize_result

WILDCARD = "<*>"

# Size of the key prefilter bitmap in 64-bit words. The bitmap is broadcast and has at most this many rows.
BITMAP_WORDS = 1 << 18

# A leaf within both limits fits in one task, so its lines are shuffled instead of their individual tokens.
SMALL_LEAF_LINES = 512
SMALL_LEAF_TOKENS = 1 << 17

# Match ASCII only, because in scripts written without spaces a whole paragraph is a single token.
_VARIABLE_TOKEN_PATTERN = r"(?<!\S)(?=[!-~]*?(?:[0-9@]|://))[!-~]++(?!\S)"
_CONSTANT_TOKEN_PATTERN = rf"(?<!\S)(?!{_VARIABLE_TOKEN_PATTERN})[<*>]*+\S"
_IRREGULAR_SPACE_PATTERN = r"\s(?:\s++|(?<! ))"
_NEEDS_CLEANING_PATTERN = r"[0-9@/\t\x0B\f\r]"

_SHAPE_COLUMNS = ("shape", "leaf", "n_tokens", "large")


@dataclass(frozen=True)
class TemplateTree:
    """Line parsing settings and the minimum document frequency at which a template is dropped.

    If set, ``long_line_documents`` overrides ``min_documents`` for lines with more than ``long_line_tokens`` tokens.
    """

    leading_tokens: int = 2
    similarity: float = 0.7
    min_documents: int = 5
    long_line_tokens: int = 50
    long_line_documents: int | None = None


def drop_recurring_lines(
    docs: DataFrame,
    tree: TemplateTree = TemplateTree(),
    keep_first: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    r"""Remove lines with a recurring template from each text, and add ``n_lines`` and ``dropped_lines``.

    Lines are split on ``\n`` and numbered from 0. With ``keep_first``, each template's lines are kept in the document
    with the lowest id, so heavily duplicated text is not removed from the corpus entirely.

    Blank lines and lines repeated only within one document are kept. A null text stays null and has no lines; a text
    with all lines removed becomes empty. Rows with the same id and text count as one document and get the same result.
    Null ids sort last, and ties are broken by a hash of the text.
    """
    dropped_df = materialize_result(
        docs.sparkSession,
        lambda: _aggregate_dropped_lines(
            find_recurring_lines(docs, tree, id_column, text_column), keep_first
        ),
    )

    # Only duplicate rows can create a hot key here, and adaptive query execution splits such skewed joins.
    joined_df = pack_rows(docs, document=row_identity(id_column, text_column)).join(
        dropped_df, "document", "left"
    )
    text = F.col("row")[text_column]
    lines = F.split(text, "\n")
    retained_lines = F.zip_with(
        lines,
        "mask",
        lambda line, is_dropped: F.when(~is_dropped.eqNullSafe(True), line),
    )
    return unpack_rows(
        joined_df,
        **{
            text_column: F.when(F.isnull("mask"), text).otherwise(
                F.array_join(retained_lines, "\n")
            )
        },
        n_lines=F.zeroifnull(F.array_size(lines)).cast("long"),
        dropped_lines=F.coalesce("dropped", F.array()),
    )


def find_recurring_lines(
    docs: DataFrame,
    tree: TemplateTree = TemplateTree(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return every line with a recurring template, keyed by ``document`` and ``line_number``.

    ``leaf`` and ``template_id`` identify the template. ``n_documents`` is its document frequency, and
    ``first_document`` is the first document that contains it.
    """
    return _match_recurring_templates(
        *_find_candidate_lines(docs, tree, id_column, text_column), tree
    )


def find_recurring_templates(
    docs: DataFrame,
    tree: TemplateTree = TemplateTree(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the text of each recurring ``template`` and its ``n_documents``, for reviewing what would be dropped.

    A token is shown if it occurs in more than half of the template's distinct lines, and is masked otherwise.
    """
    lines, leaves = _find_candidate_lines(docs, tree, id_column, text_column)
    key = ["template_id", "n_documents"]
    template_shapes = (
        _match_recurring_templates(lines, leaves, tree).select(*key, "shape").distinct()
    )
    texts = template_shapes.join(lines.select("shape", "masked").distinct(), "shape")
    tokens = texts.select(
        *key, F.posexplode(F.split("masked", " ")).alias("position", "token")
    )
    token_counts = tokens.groupBy(*key, "position", "token").count()
    token = F.when(
        F.max("count") * 2 > F.sum("count"), F.max_by("token", "count")
    ).otherwise(WILDCARD)
    template_tokens = token_counts.groupBy(*key, "position").agg(token.alias("token"))
    template = F.array_join(
        F.sort_array(F.collect_list(F.struct("position", "token")))["token"], " "
    )
    return (
        template_tokens.groupBy(*key)
        .agg(template.alias("template"))
        .select("template", "n_documents")
    )


def _aggregate_dropped_lines(recurring_lines: DataFrame, keep_first: bool) -> DataFrame:
    """Collect the ``dropped`` line numbers and the corresponding ``mask`` for each ``document``."""
    dropped_df = (
        recurring_lines.filter(F.col("document") != F.col("first_document"))
        if keep_first
        else recurring_lines
    )
    grouped_df = dropped_df.groupBy("document").agg(
        F.sort_array(F.collect_set("line_number")).alias("dropped")
    )
    return grouped_df.withColumn("mask", _to_line_mask(F.col("dropped")))


def _to_line_mask(line_numbers: Column) -> Column:
    """Convert ascending line numbers to a boolean mask ending at the last one, to avoid an array search per line."""

    def build_segment(line_number: Column, index: Column) -> Column:
        gap = line_number - F.coalesce(F.get(line_numbers, index - 1), F.lit(-1)) - 1
        return F.array_append(F.array_repeat(F.lit(False), gap), True)

    return F.flatten(F.transform(line_numbers, build_segment))


def _find_candidate_lines(
    docs: DataFrame, tree: TemplateTree, id_column: str, text_column: str
) -> tuple[DataFrame, DataFrame]:
    """Return the lines that may belong to a leaf meeting the frequency threshold, along with those leaves.

    The first scan counts lines per leaf, and the second retrieves them. Lines that are equal after masking share a
    ``shape``. A leaf is ``varied`` if it has multiple shapes and ``large`` if it is too big for one task. Both flags
    can have false positives, which only affect performance.
    """
    n_tokens = (
        F.octet_length("masked") - F.octet_length(F.replace("masked", F.lit(" "))) + 1
    )
    lines = (
        docs.select(
            row_identity(id_column, text_column).alias("document"),
            F.col(text_column).alias("text"),
        )
        .select(
            "document", F.posexplode(F.split("text", "\n")).alias("line_number", "line")
        )
        # Use explode to evaluate the column once. A plain projection would be re-evaluated for each filter.
        .select(
            "document",
            "line_number",
            F.explode(F.array(_mask_variables(F.col("line")))).alias("masked"),
        )
        .filter(F.col("masked") != "")
        .select("*", F.explode(F.array(n_tokens)).alias("n_tokens"))
        .withColumn(
            "leaf",
            F.xxhash64(
                "n_tokens", F.substring_index("masked", " ", tree.leading_tokens)
            ),
        )
        .withColumn("shape", F.xxhash64("masked"))
    )
    is_varied = (F.min("shape") != F.max("shape")).alias("varied")
    stats = lines.groupBy("leaf", "n_tokens").agg(
        F.count("*").alias("lines"), is_varied
    )
    is_large = (F.col("lines") > SMALL_LEAF_LINES) | (
        F.col("lines") * F.col("n_tokens") > SMALL_LEAF_TOKENS
    )
    leaves = materialize(
        stats.filter(F.col("lines") >= _min_document_count(tree)).select(
            "leaf", "varied", is_large.alias("large")
        )
    )
    return _prefilter_by_bitmap(lines, leaves, "leaf", "varied", "large"), leaves


def _min_document_count(tree: TemplateTree) -> Column:
    """Return the minimum document frequency for a template of length ``n_tokens``."""
    is_long = F.col("n_tokens") > tree.long_line_tokens
    return F.when(is_long, tree.long_line_documents or tree.min_documents).otherwise(
        tree.min_documents
    )


def _prefilter_by_bitmap(
    df: DataFrame, keys_df: DataFrame, key: str, *flags: str
) -> DataFrame:
    """Keep rows whose hash ``key`` may be in ``keys_df``, using a broadcast bitmap to avoid shuffling them.

    The boolean ``flags`` from ``keys_df`` are attached the same way. Both the filter and the flags can have false
    positives, but no false negatives.
    """
    word = F.pmod(F.shiftright(key, 6), F.lit(BITMAP_WORDS)).alias("word")
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(key, F.lit(64)).cast("int")
    )
    flag_bits = [
        F.bit_or(F.when(F.col(flag), bit).otherwise(0)).alias(flag) for flag in flags
    ]
    bitmap = F.broadcast(
        keys_df.groupBy(word).agg(F.bit_or(bit).alias("bits"), *flag_bits)
    )
    filtered_df = (
        df.select("*", word)
        .join(bitmap, "word")
        .filter(F.col("bits").bitwiseAND(bit) != 0)
    )
    flag_columns = [(F.col(flag).bitwiseAND(bit) != 0).alias(flag) for flag in flags]
    return materialize(filtered_df.select(*df.columns, *flag_columns))


def _mask_variables(line: Column) -> Column:
    """Replace variable tokens with wildcards and normalize whitespace.

    Most lines need no change, so a much cheaper check runs before the replacements.
    """
    masked = F.when(
        line.rlike(_CONSTANT_TOKEN_PATTERN),
        F.regexp_replace(line, _VARIABLE_TOKEN_PATTERN, WILDCARD),
    ).otherwise(line)
    normalized = F.regexp_replace(masked, _IRREGULAR_SPACE_PATTERN, " ")
    return F.trim(
        F.when(
            line.contains("  ") | line.rlike(_NEEDS_CLEANING_PATTERN), normalized
        ).otherwise(line)
    )


def _match_recurring_templates(
    lines: DataFrame, leaves: DataFrame, tree: TemplateTree
) -> DataFrame:
    shapes = _find_similar_shapes(lines, tree)
    lines = materialize(
        skew_join(
            lines.drop("masked", "varied", "large"),
            leaves,
            "leaf",
            "semi",
            spread_by="document",
        )
    )
    small_df = shapes.filter("not large").repartition("leader")
    large_df = shapes.filter("large")
    consensus = materialize(
        _build_consensus_models(small_df).union(_build_consensus_models(large_df))
    )
    matches = skew_join(
        shapes.drop("template_id"), consensus, "leader", "inner", spread_by="shape"
    ).filter(_matches_model())
    candidates = materialize(
        shapes.select("shape", "template_id").union(
            matches.select("shape", "template_id")
        )
    )

    n_documents = F.count("*").alias("n_documents")
    occurrences = (
        _with_template_id(lines, candidates)
        .select("template_id", "n_tokens", "document")
        .distinct()
    )
    counts = occurrences.groupBy("template_id", "n_tokens").agg(n_documents)
    rank = F.struct("n_documents", "template_id").alias("rank")
    recurring_df = materialize(
        counts.filter(F.col("n_documents") >= _min_document_count(tree)).select(
            "template_id", rank
        )
    )

    ranks = skew_join(
        candidates, recurring_df, "template_id", "inner", spread_by="shape"
    )
    ranked_df = materialize(
        shapes.join(
            ranks.groupBy("shape").agg(F.max("rank").alias("rank")), "shape", "left"
        )
    )
    matched_df = ranked_df.filter(F.isnotnull("rank"))
    unmatched_df = ranked_df.filter(F.isnull("rank")).drop("rank")
    models = _select_model_lines(matched_df, tree).union(
        consensus.join(recurring_df, "template_id").select("model", "rank")
    )
    best_matches = matched_df.select("shape", "rank").union(
        _find_best_matches(unmatched_df, models)
    )
    parsed_df = materialize(
        _with_template_id(
            lines, materialize(best_matches.select("shape", "rank.template_id"))
        )
    )

    groups = (
        parsed_df.select("template_id", "document").distinct().groupBy("template_id")
    )
    stats = groups.agg(n_documents, F.min("document").alias("first_document")).join(
        recurring_df, "template_id", "semi"
    )
    return skew_join(
        parsed_df.drop("n_tokens"),
        materialize(stats),
        "template_id",
        "inner",
        spread_by="document",
    )


def _find_similar_shapes(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return shapes with at least ``needed`` shared ``fields``, highest support first, and their own ``template_id``.

    Other shapes can only match themselves, but still contribute to the support counts.
    """
    small_df = _shared_fields_in_small_leaves(lines.filter("varied and not large"))
    large_df = _shared_fields_in_large_leaves(lines.filter("varied and large"))
    return materialize(
        _rank_shared_fields(small_df, tree).unionByName(
            _rank_shared_fields(large_df, tree)
        )
    )


def _count_lines_by_shape(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*_SHAPE_COLUMNS, "masked").agg(F.count("*").alias("lines"))


def _fields(shapes: DataFrame) -> DataFrame:
    tokens = shapes.select(
        "*", F.posexplode(F.split("masked", " ")).alias("position", "token")
    )
    return tokens.select(
        *_SHAPE_COLUMNS,
        "lines",
        "position",
        F.xxhash64("leaf", "position", "token").alias("field"),
    )


def _shared_fields_in_small_leaves(lines: DataFrame) -> DataFrame:
    """Return shared fields with their ``support`` and ``leader``. Partitioning by ``leaf`` avoids further shuffles."""
    shapes = _count_lines_by_shape(lines.repartition("leaf")).withColumn(
        "shapes", F.count("*").over(Window.partitionBy("leaf"))
    )
    field_window = Window.partitionBy("field", "leaf")
    field_stats = {
        "support": F.count("*").over(field_window),
        "leader": F.min("shape").over(field_window),
    }
    return (
        _fields(shapes.filter(F.col("shapes") > 1))
        .withColumns(field_stats)
        .filter(F.col("support") > 1)
    )


def _shared_fields_in_large_leaves(lines: DataFrame) -> DataFrame:
    """Return shared fields with their ``support`` and ``leader``, without sending a whole leaf or field to one task."""
    fields = _fields(materialize(_count_lines_by_shape(lines)))
    field_stats = fields.groupBy("field").agg(
        F.count("*").alias("support"), F.min("shape").alias("leader")
    )
    shared_df = materialize(field_stats.filter(F.col("support") > 1))
    return skew_join(
        _prefilter_by_bitmap(fields, shared_df, "field"),
        shared_df,
        "field",
        "inner",
        spread_by="shape",
    )


def _rank_shared_fields(shared_fields: DataFrame, tree: TemplateTree) -> DataFrame:
    sorted_fields = F.sort_array(
        F.collect_list(F.struct("support", "field", "position")), asc=False
    )
    leader = F.mode("leader", True).alias("leader")
    ranked_df = shared_fields.groupBy(*_SHAPE_COLUMNS, "lines").agg(
        sorted_fields.alias("fields"), leader
    )
    min_fields = F.greatest(
        F.ceil(F.round(F.col("n_tokens") * tree.similarity, 6)).cast("int"), F.lit(1)
    )
    similar_shapes = ranked_df.withColumn("needed", min_fields).filter(
        F.size("fields") >= F.col("needed")
    )
    min_support = F.element_at("fields", F.col("needed"))["support"]
    constant_fields = F.filter("fields", lambda field: field["support"] >= min_support)
    return similar_shapes.withColumn(
        "template_id", F.xxhash64(F.sort_array(constant_fields["field"]))
    ).drop("leaf")


def _build_consensus_models(shapes: DataFrame) -> DataFrame:
    """Build a ``model`` for each ``leader`` from the most frequent shared field at each position in its cluster."""
    fields = shapes.select("leader", "lines", F.inline("fields"))
    counts = fields.groupBy("leader", "position", "field").agg(
        F.count("*").alias("shapes"), F.sum("lines").alias("n")
    )
    most_frequent = F.max(F.struct("n", "field"))["field"].alias("field")
    consensus_fields = (
        counts.filter(F.col("shapes") > 1)
        .groupBy("leader", "position")
        .agg(most_frequent)
    )
    models = consensus_fields.groupBy("leader").agg(
        F.sort_array(F.collect_list("field")).alias("model")
    )
    return models.withColumn("template_id", F.xxhash64("model"))


def _select_model_lines(matched_df: DataFrame, tree: TemplateTree) -> DataFrame:
    """Select the lines that recur verbatim, plus each template's most frequent remaining line, as models."""
    verbatim_shape = F.when(F.col("lines") >= _min_document_count(tree), F.col("shape"))
    most_frequent = F.max_by("fields.field", F.struct("lines", "shape")).alias("model")
    return (
        matched_df.groupBy("rank", verbatim_shape)
        .agg(most_frequent)
        .select("model", "rank")
    )


def _find_best_matches(shapes: DataFrame, models: DataFrame) -> DataFrame:
    """Return the highest matching ``rank`` for each shape that matches at least one ``model``.

    Uses prefix filtering: a model sharing ``needed`` of a shape's fields must share one beyond the first
    ``needed - 1``. Those first fields are the most frequent and can be excluded from the join without missing a pair.
    """
    models = materialize(models.withColumn("model_id", F.xxhash64("model", "rank")))
    index = materialize(models.select("model_id", F.explode("model").alias("field")))
    rarest_fields = F.slice(
        F.col("fields.field"), F.col("needed"), F.size("fields") - F.col("needed") + 1
    )
    probes = materialize(
        shapes.select("shape", F.explode(rarest_fields).alias("field"))
    )
    pairs = (
        skew_join(probes, index, "field", "inner", spread_by="shape")
        .select("shape", "model_id")
        .distinct()
    )
    candidates = pairs.join(shapes.select("shape", "fields", "needed"), "shape")
    joined_df = skew_join(
        candidates, models, "model_id", "inner", spread_by="shape", costly_rows=True
    )
    return (
        joined_df.filter(_matches_model())
        .groupBy("shape")
        .agg(F.max("rank").alias("rank"))
    )


def _matches_model() -> Column:
    return F.size(F.array_intersect("fields.field", "model")) >= F.col("needed")


def _with_template_id(lines: DataFrame, templates: DataFrame) -> DataFrame:
    """Return one row per line and ``template_id`` of its shape. An unmatched shape is used as its own template."""
    joined_df = skew_join(lines, templates, "shape", spread_by="document")
    return joined_df.withColumn("template_id", F.coalesce("template_id", "shape"))
