"""Ego-network file sets: discovery, parsing, validation and loading.

A folder holds, for each ego ``E``, the files ``E.featnames`` (``<index>
<name>`` per line), ``E.egofeat`` (one line of K flags), ``E.feat`` (``<id>
<f0> ... <fK-1>`` per vertex) and ``E.edges`` (``<src> <dst>`` per line);
flag 1 sets the named attribute.  The ego is linked to every vertex of its
``.feat`` file.  Folders may hold other entries, which only take part in
discovery.

The functions work on a *lines* table ``(dataset, file_name, line_no, line)``
with 1-based line numbers; :func:`read_ego_folder` builds it from a real
folder, so every rule below runs the same on files and on tables.  All work
is joins, windows and aggregates keyed by ``(dataset, ego_id)``; no file is
ever gathered in one place, and a broken line becomes a row of the
violations table rather than a failure.

Rules, in the order a line is checked (a line gets only its first rule):
``missing_file`` and ``egofeat_lines`` (file-level, line 0), ``numbering``,
``not_integer``, ``arity``, ``width``, ``repeated_vertex``.  A file set with
any violation is rejected and not loaded.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halo.functions.attributes import clean_attrs
from halo.functions.tokens import all_integers, base_name, extension, to_long, tokens

KINDS = ("featnames", "egofeat", "feat", "edges")
GRAPH = ["dataset", "ego_id"]


def classify(lines: DataFrame) -> DataFrame:
    """Add ``ego_id`` (from the name before the first '.') and ``kind``."""
    return lines.select(
        "dataset", "file_name", "line_no", "line",
        to_long(base_name(F.col("file_name"))).alias("ego_id"),
        extension(F.col("file_name")).alias("kind"),
    )


def ego_lines(lines: DataFrame, kind: str | None = None) -> DataFrame:
    """Lines of ego files (of one kind when given), with ``ego_id`` and ``kind``."""
    c = classify(lines).where(F.col("ego_id").isNotNull() & F.col("kind").isin(*KINDS))
    return c.where(F.col("kind") == kind) if kind else c


def discover_egos(lines: DataFrame, entries: DataFrame | None = None) -> DataFrame:
    """``(dataset, ego_id)`` for every entry whose base name is an integer.

    ``entries(dataset, file_name)`` may list folder entries that have no
    lines (binary or empty files); they take part in discovery only.
    """
    names = lines.select("dataset", "file_name")
    if entries is not None:
        names = names.unionByName(entries.select("dataset", "file_name"))
    return (names.distinct()
            .select("dataset", to_long(base_name(F.col("file_name"))).alias("ego_id"))
            .where(F.col("ego_id").isNotNull()).distinct())


def file_sets(lines: DataFrame, entries: DataFrame | None = None) -> DataFrame:
    """``(dataset, ego_id, n_featnames, n_egofeat, n_feat, n_edges)``: one row per discovered ego.

    One partially aggregated pass over the lines gives discovery and the
    line count of each of the ego's files (0 when the file is missing).
    """
    c = classify(lines).select("dataset", "ego_id", "kind")
    if entries is not None:
        c = c.unionByName(classify(entries.select(
            "dataset", "file_name", F.lit(0).cast("bigint").alias("line_no"), F.lit(None).cast("string").alias("line")))
            .select("dataset", "ego_id", F.lit("").alias("kind")))
    return (c.where(F.col("ego_id").isNotNull())
            .groupBy(*GRAPH)
            .agg(*[F.sum((F.col("kind") == k).cast("long")).alias(f"n_{k}") for k in KINDS]))


def parse_feature_names(lines: DataFrame) -> DataFrame:
    """``(dataset, ego_id, feature_idx, name)``: name is the text after the first space."""
    fn = ego_lines(lines, "featnames")
    return fn.select(
        "dataset", "ego_id", (F.col("line_no") - 1).cast("int").alias("feature_idx"),
        F.regexp_extract("line", r"^[^ ]* ([\s\S]*)$", 1).alias("name"))


def dictionaries(lines: DataFrame) -> DataFrame:
    """``(dataset, ego_id, k, names)``: each ego's names ordered by index."""
    names = parse_feature_names(lines)
    return names.groupBy(*GRAPH).agg(
        F.count(F.lit(1)).alias("k"),
        F.transform(F.sort_array(F.collect_list(F.struct("feature_idx", "name"))),
                    lambda s: s["name"]).alias("names"))


def _with_dictionary(rows: DataFrame, dicts: DataFrame) -> DataFrame:
    return (rows.join(dicts, on=GRAPH, how="left")
            .withColumn("k", F.coalesce("k", F.lit(0)))
            .withColumn("names", F.coalesce("names", F.array().cast("array<string>"))))


def _decode(names, toks, first: int):
    """Names whose flag token (at ``first`` + index) is exactly the integer 1."""
    picked = F.filter(names, lambda n, i: F.coalesce(to_long(F.get(toks, i + first)) == 1, F.lit(False)))
    return clean_attrs(picked)


def parse_edge_lines(lines: DataFrame) -> DataFrame:
    """``(dataset, ego_id, line_no, src, dst)`` for lines of exactly two integers."""
    e = ego_lines(lines, "edges").withColumn("_t", tokens(F.col("line")))
    return (e.where((F.size("_t") == 2) & all_integers(F.col("_t")))
            .select("dataset", "ego_id", "line_no",
                    to_long(F.col("_t")[0]).alias("src"), to_long(F.col("_t")[1]).alias("dst")))


def parse_node_features(lines: DataFrame, dicts: DataFrame | None = None) -> DataFrame:
    """``(dataset, ego_id, line_no, vertex_id, attrs)`` for well-formed feat lines."""
    d = dicts if dicts is not None else dictionaries(lines)
    f = _with_dictionary(ego_lines(lines, "feat").withColumn("_t", tokens(F.col("line"))), d)
    return (f.where((F.size("_t") == F.col("k") + 1) & all_integers(F.col("_t")))
            .select("dataset", "ego_id", "line_no", to_long(F.col("_t")[0]).alias("vertex_id"),
                    _decode(F.col("names"), F.col("_t"), 1).alias("attrs")))


def parse_ego_features(lines: DataFrame, dicts: DataFrame | None = None) -> DataFrame:
    """``(dataset, ego_id, attrs)`` for egos whose egofeat file is one well-formed line."""
    d = dicts if dicts is not None else dictionaries(lines)
    eg = ego_lines(lines, "egofeat")
    single = eg.groupBy(*GRAPH).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == 1)
    f = _with_dictionary(eg.join(single.select(*GRAPH), GRAPH, "left_semi")
                         .withColumn("_t", tokens(F.col("line"))), d)
    return (f.where((F.size("_t") == F.col("k")) & all_integers(F.col("_t")))
            .select("dataset", "ego_id", _decode(F.col("names"), F.col("_t"), 0).alias("attrs")))


def line_facts(lines: DataFrame) -> DataFrame:
    """``(dataset, ego_id, file_name, kind, line_no, size, first, rule)``: what the rules need to know of each line.

    ``rule`` is set where the line alone breaks one; ``size`` counts its tokens
    and ``first`` is the first as an integer.  Lines that no rule can concern any
    more are left out, among them all well-formed edge lines.
    """
    t = ego_lines(lines).withColumn("_t", tokens(F.col("line")))
    kind, size = F.col("kind"), F.size("_t")
    rule = (
        F.when((kind == "featnames")
               & (F.substring_index("line", " ", 1) != (F.col("line_no") - 1).cast("string")), "numbering")
        .when((kind != "featnames") & ~all_integers(F.col("_t")), "not_integer")
        .when((kind == "edges") & (size != 2), "arity")
    )
    facts = t.select(*GRAPH, "file_name", "kind", "line_no", size.alias("size"), to_long(F.col("_t")[0]).alias("first"), rule.alias("rule"))
    return facts.where(F.col("rule").isNotNull() | F.col("kind").isin("feat", "egofeat"))


def violations_of(sets: DataFrame, facts: DataFrame) -> DataFrame:
    """Every violation, given all file sets (:func:`file_sets`) and the facts of all their lines."""
    ego_text = F.col("ego_id").cast("string")

    def file_rule(kind: str, rule: str, broken) -> Column:
        return F.struct(F.concat(ego_text, F.lit("." + kind)).alias("file_name"),
                        F.lit(0).cast("bigint").alias("line_no"), F.lit(rule).alias("rule"),
                        broken.alias("broken"))

    checks = F.array(
        file_rule("featnames", "missing_file", F.col("n_featnames") == 0),
        file_rule("feat", "missing_file", F.col("n_feat") == 0),
        file_rule("edges", "missing_file", F.col("n_edges") == 0),
        file_rule("egofeat", "egofeat_lines", F.col("n_egofeat") != 1),
    )
    file_rules = (sets.select(*GRAPH, F.inline(F.filter(checks, lambda r: r["broken"])))
                  .select(*GRAPH, "file_name", "line_no", "rule"))

    cols = [*GRAPH, "file_name", "line_no"]
    flags = facts.where(F.col("kind").isin("feat", "egofeat")).join(sets.select(*GRAPH, F.col("n_featnames").alias("k")), GRAPH)
    width = F.col("size") != F.col("k") + (F.col("kind") == "feat").cast("int")
    rule = F.coalesce("rule", F.when(width, "width"))
    # Only feat lines need the earlier-line window, so only they are sorted by vertex id.
    earlier = Window.partitionBy(*GRAPH, "first").orderBy("line_no")
    repeated = F.col("first").isNotNull() & (
        (F.col("first") == F.col("ego_id")) | (F.row_number().over(earlier) > 1))
    line_rules = (flags.where(F.col("kind") == "feat").select(*cols, F.coalesce(rule, F.when(repeated, "repeated_vertex")).alias("rule"))
                  .unionByName(flags.where(F.col("kind") == "egofeat").select(*cols, rule.alias("rule")))
                  .unionByName(facts.where(~F.col("kind").isin("feat", "egofeat")).select(*cols, "rule")))
    return line_rules.where(F.col("rule").isNotNull()).unionByName(file_rules).select("dataset", "ego_id", "file_name", "line_no", "rule")


def validate_ego_files(lines: DataFrame, entries: DataFrame | None = None) -> DataFrame:
    """Every violation of every discovered file set: ``(dataset, ego_id, file_name, line_no, rule)``."""
    return violations_of(file_sets(lines, entries), line_facts(lines))


def accepted_egos(lines: DataFrame, violations: DataFrame, entries: DataFrame | None = None) -> DataFrame:
    """File sets with no violation."""
    return file_sets(lines, entries).select(*GRAPH).join(violations.select(*GRAPH).distinct(), GRAPH, "left_anti")


def accepted_lines(lines: DataFrame, accepted: DataFrame) -> DataFrame:
    """The ego-file lines of accepted file sets only."""
    keyed = lines.withColumn("_ego", to_long(base_name(F.col("file_name"))))
    ok = accepted.select(F.col("dataset"), F.col("ego_id").alias("_ego"))
    return keyed.join(ok, ["dataset", "_ego"], "left_semi").drop("_ego")


def load_ego_vertices(lines: DataFrame, accepted: DataFrame) -> DataFrame:
    """``(dataset, ego_id, vertex_id, attrs)``: the ego and its feat vertices.

    Accepted file sets have exactly one well-formed egofeat line and only
    well-formed feat lines, so the lines are restricted to them once and
    decoded without further counting.
    """
    ok = accepted_lines(lines, accepted)
    d = dictionaries(ok)
    ego = _with_dictionary(ego_lines(ok, "egofeat").withColumn("_t", tokens(F.col("line"))), d).select(
        *GRAPH, F.col("ego_id").alias("vertex_id"), _decode(F.col("names"), F.col("_t"), 0).alias("attrs"))
    feat = parse_node_features(ok, d).select(*GRAPH, "vertex_id", "attrs")
    return ego.unionByName(feat)


def ego_star_edges(vertices: DataFrame) -> DataFrame:
    """``(dataset, ego_id, src, dst)``: the ego linked to every other vertex."""
    return vertices.where(F.col("vertex_id") != F.col("ego_id")).select(
        *GRAPH, F.col("ego_id").alias("src"), F.col("vertex_id").alias("dst"))


def load_ego_edges(lines: DataFrame, accepted: DataFrame, vertices: DataFrame,
                   bidirectional: Collection[str] = ()) -> DataFrame:
    """``(dataset, ego_id, src, dst)``: file edges plus ego edges.

    Folders named in ``bidirectional`` are read both ways: each edge is added reversed too.
    """
    file_edges = parse_edge_lines(accepted_lines(lines, accepted)).select(*GRAPH, "src", "dst")
    bag = file_edges.unionByName(ego_star_edges(vertices))
    both = F.array(
        F.struct(F.col("src").alias("src"), F.col("dst").alias("dst")),
        F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")),
    )
    one = F.array(F.struct(F.col("src").alias("src"), F.col("dst").alias("dst")))
    return bag.select(*GRAPH, F.inline(F.when(F.col("dataset").isin(*bidirectional), both).otherwise(one)))


def write_keyed(df: DataFrame, path: str, order: list[str] | None = None) -> DataFrame:
    """Write a table keyed by folder and ego: one folder per dataset, rows
    sorted by ``(ego_id, order...)`` inside every file.

    Sorting within the existing partitions adds no shuffle and never sends a
    large ego to one task; the sort lets readers skip row groups by ego.
    """
    cols = GRAPH + [c for c in (order or df.columns) if c not in GRAPH]
    df.sortWithinPartitions(*cols).write.mode("overwrite").partitionBy("dataset").parquet(path)
    # With its schema an empty table can be read too, and folder names stay strings.
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


# ---------------------------------------------------------------- real folders

def read_ego_folder(spark: SparkSession, folder: str, dataset: str) -> tuple[DataFrame, DataFrame]:
    """Read a folder of ego files as ``(lines, entries)``.

    ``lines`` has exact 1-based line numbers without gathering a file in one
    task: inside each input split the rows arrive in order with consecutive
    ids, so a line's number is the lines of the file's earlier splits plus
    its index in its split.  ``entries`` lists every non-empty entry name,
    read from file metadata only, for discovery.
    """
    pattern = "*.{" + ",".join(KINDS) + "}"
    raw = spark.read.option("pathGlobFilter", pattern).text(folder)
    t = raw.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_rid"))
    splits = t.groupBy("file_name", "_start").agg(F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_min"))
    before = Window.partitionBy("file_name").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    lines = (t.join(splits, ["file_name", "_start"])
             .select(F.lit(dataset).alias("dataset"), "file_name",
                     (F.col("_off") + F.col("_rid") - F.col("_min") + 1).alias("line_no"), "line"))
    entries = (spark.read.format("binaryFile").load(folder)
               .select(F.lit(dataset).alias("dataset"), F.col("_metadata.file_name").alias("file_name")))
    return lines, entries


def write_ego_folder(rendered: DataFrame, folder: str) -> None:
    """Write ``(file_name, line_no, line)`` rows as text files named ``file_name``.

    Each file is written by one task in line order; the part files are then
    given their entry names by a metadata-only rename on the file system.
    """
    spark = rendered.sparkSession
    staging = f"{folder.rstrip('/')}/_staging-{uuid.uuid4().hex[:8]}"
    (rendered.repartition("file_name").sortWithinPartitions("file_name", "line_no")
     .select("file_name", "line").write.partitionBy("file_name").text(staging))
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path_cls = jvm.org.apache.hadoop.fs.Path
    stage_path = path_cls(staging)
    fs = stage_path.getFileSystem(conf)
    for status in fs.listStatus(stage_path):
        name = status.getPath().getName()
        if not name.startswith("file_name="):
            continue
        target_name = name[len("file_name="):]
        target_name = jvm.java.net.URLDecoder.decode(target_name, "UTF-8")
        parts = [s.getPath() for s in fs.listStatus(status.getPath()) if s.getPath().getName().startswith("part-")]
        if len(parts) != 1:
            raise RuntimeError(f"expected one part file for {target_name}, found {len(parts)}")
        fs.rename(parts[0], path_cls(f"{folder.rstrip('/')}/{target_name}"))
    fs.delete(stage_path, True)
