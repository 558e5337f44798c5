"""Streaming jobs over incoming article files and the edit feed.

No job drops late rows, so the results do not depend on arrival order. A job restarted with the same folder
resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from rankmill.functions.clock import hour_start, is_between
from rankmill.functions.text import term_counts
from rankmill.jobs.updates import GraphTable
from rankmill.operators.corpus.articles import classify_lines
from rankmill.operators.corpus.edits import (
    STAMP,
    STAMP_SCHEMA,
    newer_edits,
    stamp_unedited,
    usable_edits,
)
from rankmill.operators.graph.links import raw_link_targets
from rankmill.operators.grouping import union_all
from rankmill.operators.ranking.pagerank import Ranking, RankOptions, pagerank
from rankmill.operators.search.index import inverse_document_frequency
from rankmill.operators.skew import join_skewed, semi_join_keys
from rankmill.runtime.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from rankmill.sources import folders
from rankmill.sources.tables import SCHEMAS, write_table
from rankmill.sources.versioned import (
    AppendTable,
    KeyedTable,
    LookupTable,
    VersionedFolder,
)
from rankmill.streaming.feeds import LiveTable, start_batch_writer

_LINE_SCHEMA = "line_id BIGINT, release_id BIGINT, file_name STRING"


def ingest_articles(
    lines: DataFrame, folder: str, interval: str | None = None
) -> LiveTable:
    """Append valid lines to ``records/`` and rejected lines to ``quarantine/``; ``read`` returns per-file counts."""
    spark = lines.sparkSession
    record_schema = f"{_LINE_SCHEMA}, article_id BIGINT, title STRING, body STRING, links ARRAY<BIGINT>"
    quarantine_schema = f"{_LINE_SCHEMA}, line_text STRING, reason STRING"
    records_table = AppendTable(spark, folders.join(folder, "records"), record_schema)
    quarantine_table = AppendTable(
        spark, folders.join(folder, "quarantine"), quarantine_schema
    )

    def write_batch(batch_df: DataFrame, version: int) -> None:
        is_rejected = isnotnull("reason")
        parsed_df = (
            classify_lines(batch_df)
            .withColumn("line_text", when(is_rejected, col("line_text")))
            .persist()
        )
        try:
            quarantine_table.append(parsed_df.filter(is_rejected), version)
            records_table.append(parsed_df.filter(~is_rejected), version)
        finally:
            parsed_df.unpersist()

    def read_file_stats() -> DataFrame:
        return (
            union_all([records_table.read(), quarantine_table.read()])
            .groupBy("file_name")
            .agg(
                count("article_id").alias("valid_lines"),
                count("reason").alias("rejected_lines"),
                coalesce(F.sum(array_size("links")), lit(0)).alias("link_entries"),
                F.min("article_id").alias("min_id"),
                F.max("article_id").alias("max_id"),
            )
        )

    return LiveTable(
        start_batch_writer(lines, records_table, write_batch, interval), read_file_stats
    )


def track_article_state(
    edits: DataFrame, folder: str, interval: str | None = None
) -> LiveTable:
    """Maintain the latest version and edit count of every edited article, including deleted ones."""
    schema = (
        "article_id BIGINT, edit_id BIGINT, edited_at TIMESTAMP_NTZ, is_deleted BOOLEAN, title STRING, "
        "links ARRAY<BIGINT>, edits BIGINT"
    )
    table = KeyedTable(edits.sparkSession, folder, schema, ["article_id"])
    latest_edits = (
        usable_edits(edits)
        .drop("body")
        .dropDuplicates(["edit_id"])
        .groupBy("article_id")
        .agg(
            F.max(struct(*STAMP, "title", "links")).alias("winner"),
            count("*").alias("edits"),
        )
        .select("article_id", "winner.*", "edits")
        .withColumns(
            {name: when(~col("is_deleted"), col(name)) for name in ("title", "links")}
        )
    )
    return LiveTable(
        start_batch_writer(latest_edits, table, table.upsert, interval, "update"),
        table.read,
    )


def track_term_dictionary(
    edits: DataFrame, articles: DataFrame, folder: str, interval: str | None = None
) -> LiveTable:
    """Incrementally maintain ``(term, df, occurrences, idf)``, initialized from ``articles``.

    Term counts are stored per article, so each batch subtracts the counts of the texts it replaces and upserts only
    the affected terms.
    """
    spark = edits.sparkSession
    text_schema = f"article_id BIGINT, counts ARRAY<STRUCT<term: STRING, tf: BIGINT>>, {STAMP_SCHEMA}"
    texts_table = KeyedTable(
        spark, folders.join(folder, "texts"), text_schema, ["article_id"]
    )
    terms_table = KeyedTable(
        spark,
        folders.join(folder, "terms"),
        "term STRING, df BIGINT, occurrences BIGINT",
        ["term"],
    )
    # Add an empty sentinel term to every non-deleted article. No text can contain it, so its df is the corpus size.
    counts = array_append(term_counts("body"), expr("struct('' AS term, 0L AS tf)"))
    active_counts = when(~col("is_deleted"), counts)

    def explode_term_deltas(df: DataFrame, column: str, sign: int) -> DataFrame:
        exploded_df = df.select(inline(column))
        return exploded_df.select(
            "term", lit(sign).alias("df"), (sign * col("tf")).alias("occurrences")
        )

    def sum_by_term(*dfs: DataFrame) -> DataFrame:
        return (
            union_all(dfs)
            .groupBy("term")
            .agg(*(F.sum(name).alias(name) for name in ("df", "occurrences")))
        )

    def write_batch(batch_df: DataFrame, version: int) -> None:
        new_edits = newer_edits(batch_df, texts_table.read(before=version))
        updates = materialize(
            new_edits.select(
                "article_id", active_counts.alias("counts"), *STAMP, "stored"
            )
        )
        texts_table.upsert(updates, version)
        deltas = explode_term_deltas(updates, "counts", 1).union(
            explode_term_deltas(updates, "stored.counts", -1)
        )
        affected_terms = terms_table.read(before=version).join(
            deltas.select("term").distinct(), "term", "left_semi"
        )
        terms_table.upsert(sum_by_term(affected_terms, deltas), version)

    def read_dictionary() -> DataFrame:
        terms = terms_table.read()
        (corpus_size,) = (
            terms.filter("term = ''").selectExpr("coalesce(sum(df), 0)").first()
        )
        return terms.filter("term != '' AND df > 0").select(
            "*", inverse_document_frequency(corpus_size)
        )

    texts_table.upsert(
        stamp_unedited(articles).withColumn("counts", active_counts), version=0
    )
    terms_table.upsert(
        sum_by_term(explode_term_deltas(texts_table.read(before=1), "counts", 1)),
        version=0,
    )
    return LiveTable(
        start_batch_writer(edits, terms_table, write_batch, interval), read_dictionary
    )


def track_ranks(
    edits: DataFrame,
    articles: DataFrame,
    folder: str,
    interval: str | None = None,
    total_error: float = 0.01,
) -> LiveTable:
    """Publish a full PageRank table after every batch, within ``total_error`` of the updated graph's exact ranks.

    Each run warm-starts from the last published ranks and stops as soon as the error bound is guaranteed. It uses
    the stream's own session, so its settings never leak into the caller's session.
    """
    spark = edits.sparkSession
    options = RankOptions().within_total_error(total_error)
    ranks_table = VersionedFolder(spark, folders.join(folder, "ranks"))

    def get_graph_table(session: SparkSession) -> GraphTable:
        return GraphTable(session, folders.join(folder, "graph"))

    def read_latest_ranks(session: SparkSession) -> DataFrame:
        return session.read.schema(SCHEMAS["stored_ranks"]).parquet(
            ranks_table.path(ranks_table.versions()[-1])
        )

    def publish_ranks(
        graph_table: GraphTable, version: int, initial_ranking: Ranking | None
    ) -> None:
        write_table(
            pagerank(graph_table.read(), options, initial_ranking).ranks,
            ranks_table.path(version),
        )
        ranks_table.commit(version)

    def write_batch(batch_df: DataFrame, version: int) -> None:
        graph_table = get_graph_table(batch_df.sparkSession)
        graph_table.apply(batch_df, version)
        publish_ranks(
            graph_table, version, Ranking(read_latest_ranks(batch_df.sparkSession))
        )

    if not ranks_table.has(0):
        with scratch_scope(spark):
            get_graph_table(spark).create(articles)
            publish_ranks(get_graph_table(spark), 0, None)
    query = start_batch_writer(edits, ranks_table, write_batch, interval)
    return LiveTable(
        query,
        lambda: read_latest_ranks(spark).withColumnRenamed(
            "page_rank", "rank_estimate"
        ),
    )


def watch_link_bursts(
    edits: DataFrame,
    articles: DataFrame,
    folder: str,
    interval: str | None = None,
    min_sources: int = 5,
) -> LiveTable:
    """Alert when at least ``min_sources`` articles add a link to the same target in the same hour.

    Links already present in ``articles`` are ignored. Each batch reads only the links of its edited articles and
    recounts only the affected ``(hour_start, target_id)`` keys.
    """
    spark = edits.sparkSession
    burst_keys = ["hour_start", "target_id"]
    target_id = explode("wanted").alias("target_id")
    burst_schema = "hour_start TIMESTAMP_NTZ, target_id BIGINT"
    alerts_table = KeyedTable(
        spark,
        folders.join(folder, "alerts"),
        f"{burst_schema}, sources BIGINT, edits BIGINT",
        burst_keys,
    )
    link_schema = f"{burst_schema}, article_id BIGINT, edit_id BIGINT"
    new_links_table = LookupTable(
        spark, folders.join(folder, "planted"), link_schema, "hour_start"
    )
    baseline_links = materialize(
        articles.select("article_id", raw_link_targets()).sortWithinPartitions(
            "article_id"
        )
    )

    def write_batch(batch_df: DataFrame, version: int) -> None:
        updates = usable_edits(batch_df).filter("NOT is_deleted")
        updates = materialize(
            updates.select(
                hour_start("edited_at"), "article_id", "edit_id", raw_link_targets()
            )
        )
        # Join on (article_id, target_id) rather than article_id alone to avoid skew from heavily edited articles.
        existing_links = semi_join_keys(baseline_links, updates, "article_id").select(
            "article_id", target_id
        )
        new_links = updates.select(
            "hour_start", "article_id", "edit_id", target_id
        ).join(existing_links, existing_links.columns, "left_anti")
        hour_range = {
            "first": F.min("hour_start").cast("string"),
            "last": F.max("hour_start").cast("string"),
        }
        new_links, hour_range = materialize_with_metrics(new_links, **hour_range)
        new_links_table.append(new_links, version)
        affected_keys = materialize(new_links.select(*burst_keys).distinct())
        links = join_skewed(
            new_links_table.read().filter(is_between("hour_start", **hour_range)),
            affected_keys,
            burst_keys,
            "left_semi",
        )
        counts = count_distinct("article_id").alias("sources"), count_distinct(
            "edit_id"
        ).alias("edits")
        alerts_table.upsert(
            links.groupBy(*burst_keys)
            .agg(*counts)
            .filter(col("sources") >= min_sources),
            version,
        )

    return LiveTable(
        start_batch_writer(edits, alerts_table, write_batch, interval),
        alerts_table.read,
    )
