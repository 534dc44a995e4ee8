"""Refresh jobs: validate staging, build and publish the star, then the marts.

All checks run before the first write, and tables become visible only through
the store's commit at the end of a run, so a failure at any step leaves the
previously published tables as they were.  A stopped job is simply started again:
it builds everything anew from the input as it then is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kennel.operators import likely_among
from kennel.plans import checks, marts
from kennel.plans.graph import record_key, relationships
from kennel.plans.incremental import star_delta
from kennel.plans.ingest import accepted_rows, audit_files, parsed_once, redelivered_files
from kennel.plans.mart_state import MEMBER_DIMENSIONS, TOTALS_TABLE, KeptTotals, MartState, extended, members_table, state_of
from kennel.plans.star import Star, build_star, v_country
from kennel.schemas import MARTS, STAGING_NAMES, STAR_TABLES
from kennel.sources.landed import read_csv_folder
from kennel.sources.tables import TableStore, new_run_id

STAR_SORT_KEYS = {
    "dim_customer": ("customer_id",),
    "dim_seller": ("seller_id",),
    "dim_store": ("store_id",),
    "dim_supplier": ("supplier_id",),
    "dim_product": ("product_id",),
    "fact_sales": ("sale_id",),
}
PUBLISHED = (*STAR_TABLES, "v_country", *[name for name, _, _ in MARTS])
STAGING_TABLE = "sale_records"
LANDED_FILES = "landed_files"
REJECTED_RECORDS = "rejected_records"
WITHDRAWN_FILES = "withdrawn_files"


class RefreshFailed(RuntimeError):
    """A check found violations; nothing was published."""

    def __init__(self, check: str, rules: list[dict]):
        super().__init__(f"{check} failed: {rules}")
        self.check = check
        self.rules = rules


def require_clean(name: str, report: DataFrame) -> None:
    bad = checks.failed_rules(report)
    if bad:
        raise RefreshFailed(name, bad)


def validated_star(staging: DataFrame) -> Star:
    """Check staging, build the star, and check its keys; raise ``RefreshFailed`` on any violation."""
    require_clean("check_not_null", checks.check_not_null(staging))
    star = build_star(staging)
    require_clean("check_unique", checks.check_unique(star))
    require_clean("check_foreign_key", checks.check_foreign_key(star))
    return star


def _counts_frame(spark: SparkSession, counts: dict[str, int], name_column: str = "table_name") -> DataFrame:
    return spark.createDataFrame(list(counts.items()), f"{name_column} string, row_count bigint")


def _write_star(store: TableStore, run_id: str, star: Star) -> dict[str, int]:
    tables = star.tables()
    # Dense-key outputs come range-partitioned and sorted by their key already.
    return {
        name: store.write(run_id, name, tables[name], STAR_SORT_KEYS[name], range_ordered=True)
        for name in STAR_TABLES
    }


def _write_marts(store: TableStore, run_id: str, totals: marts.SalesTotals) -> dict[str, int]:
    return {
        name: store.write(run_id, name, marts.MART_BUILDERS[name](totals), key) for name, key, _ in MARTS
    }


def _mart_report(store: TableStore) -> DataFrame:
    counts = store.row_counts()
    rows = [
        (name, counts[name], store.read(name).agg(F.sum(revenue).alias("r")).first().r)
        for name, _, revenue in MARTS
    ]
    return store.spark.createDataFrame(rows, "mart_name string, row_count bigint, revenue_total double")


def build_star_schema(staging: DataFrame, target: str) -> DataFrame:
    """Validate, build and publish the five dimensions and the fact as one set.

    Returns one row per written table: ``table_name``, ``row_count``.
    """
    spark = staging.sparkSession
    run_id = new_run_id()
    store = TableStore(spark, target)
    star = validated_star(staging)
    counts = _write_star(store, run_id, star)
    store.commit(run_id)
    star.register()
    return _counts_frame(spark, counts)


def build_marts(staging: DataFrame, target: str) -> DataFrame:
    """Build the star (validated) and publish the six marts from one pass over its fact.

    Returns ``mart_name``, ``row_count`` and ``revenue_total``, the sum of the
    mart's revenue column as published.
    """
    run_id = new_run_id()
    store = TableStore(staging.sparkSession, target)
    star = validated_star(staging)
    _write_marts(store, run_id, marts.SalesTotals(star, shared=True))
    store.commit(run_id)
    return _mart_report(store)


def _publish_all(store: TableStore, run_id: str, star: Star) -> dict[str, int]:
    counts = _write_star(store, run_id, star)
    counts["v_country"] = store.write(run_id, "v_country", v_country(star), ("country",))
    counts.update(_write_marts(store, run_id, marts.SalesTotals(star, shared=True)))
    store.commit(run_id)
    return counts


def refresh_warehouse(staging: DataFrame, target: str) -> DataFrame:
    """Validate staging, then publish the star, ``v_country`` and the six marts together.

    On any failed check nothing is written.  Returns ``table_name``, ``row_count``.
    """
    spark = staging.sparkSession
    run_id = new_run_id()
    store = TableStore(spark, target)
    star = validated_star(staging)
    counts = _publish_all(store, run_id, star)
    star.register()
    return _counts_frame(spark, counts)


def current_staging(staging: DataFrame, target: str) -> DataFrame:
    """The staging table that loads into ``target`` have extended, or ``staging`` before any load."""
    store = TableStore(staging.sparkSession, target)
    return (store.read(STAGING_TABLE) if store.has(STAGING_TABLE) else staging).select(*STAGING_NAMES)


class _Load:
    """Landed files that ``target`` has not judged yet, ready to be written by one run."""

    def __init__(self, store: TableStore, staging: DataFrame, records: DataFrame):
        self.store = store
        self.current = current_staging(staging, store.root)
        if store.has(LANDED_FILES):
            records = records.join(store.read(LANDED_FILES).select("file_name"), "file_name", "left_anti")
        self.is_empty = records.isEmpty()
        parsed = parsed_once(records)
        # Materialized so that no check of the star build is evaluated on records
        # of rejected files (filters may be pushed below the acceptance join).
        self.rows = accepted_rows(parsed).select("file_name", *STAGING_NAMES).checkpoint(eager=True)
        self.batch = self.rows.drop("file_name")
        self.files = audit_files(records, parsed)
        self.rejected = parsed.where(F.col("reason").isNotNull()).select("file_name", "record_no", "arrived_at", "reason")

    def unseen(self, commit: int) -> DataFrame:
        """The rows of this load, and those that earlier loads staged after ``commit``."""
        parts = self.store.added_since(STAGING_TABLE, commit)
        if not parts:
            return self.batch
        return self.batch.unionByName(self.store.read_runs(STAGING_TABLE, parts).select(*STAGING_NAMES))

    def write(self, run_id: str) -> None:
        """Add the accepted rows to staging, and each file's verdict and bad records to their tables.

        The first load also copies the staging table it starts from; no later one does.
        """
        if not self.store.has(STAGING_TABLE):
            self.store.write(run_id, STAGING_TABLE, self.current, mode="base")
        self.store.write(run_id, STAGING_TABLE, self.batch, mode="append")
        self.store.write(run_id, REJECTED_RECORDS, self.rejected, ("file_name", "record_no"), "append")
        self.store.write(run_id, LANDED_FILES, self.files.withColumn("run_id", F.lit(run_id)), ("file_name",), "append")


def load_csv_folder(staging: DataFrame, folder: str, target: str) -> DataFrame:
    """Append the sale CSV files of ``folder`` to the staging table in ``target``.

    Files are judged as ``append_sale_batch`` does: whole or not at all, each name once,
    with its verdict, row count and bad records kept in ``target``.  Returns the loaded
    rows behind the ``file_name`` they came from.
    """
    store, run_id = TableStore(staging.sparkSession, target), new_run_id()
    load = _Load(store, staging, read_csv_folder(staging.sparkSession, folder))
    load.write(run_id)
    store.commit(run_id)
    return load.rows


def append_sale_batch(staging: DataFrame, records: DataFrame, target: str) -> DataFrame:
    """Append the accepted rows of new landed files to the staging table in ``target``; returns that table.

    Every file is judged once: ``landed_files`` keeps its verdict with its record and
    row counts, ``rejected_records`` the bad records.  Nothing is deduplicated.
    """
    store, run_id = TableStore(staging.sparkSession, target), new_run_id()
    _Load(store, staging, records).write(run_id)
    store.commit(run_id)
    return store.read(STAGING_TABLE).select(*STAGING_NAMES)


def append_files_separately(staging: DataFrame, records: DataFrame, target: str) -> DataFrame:
    """Append each new landed file by a load of its own, in order of their names; returns the staging table.

    The tables are then what ``append_sale_batch`` makes of one file after the other, but
    the files are parsed and written together.
    """
    spark = staging.sparkSession
    store, run_id = TableStore(spark, target), new_run_id()
    load = _Load(store, staging, records)
    if not store.has(STAGING_TABLE):
        store.write(run_id, STAGING_TABLE, load.current, mode="base")
        store.write(run_id, REJECTED_RECORDS, load.rejected.limit(0), mode="append")
        store.commit(run_id)
    names = sorted(row.file_name for row in load.files.select("file_name").collect())
    if names:
        runs = {name: f"{run_id}-{place}" for place, name in enumerate(names)}
        of_file = spark.createDataFrame([*runs.items()], "file_name string, run string")
        store.append_each([*runs.values()], {
            STAGING_TABLE: load.rows.join(of_file, "file_name").drop("file_name"),
            REJECTED_RECORDS: load.rejected.join(of_file, "file_name"),
            LANDED_FILES: load.files.join(of_file, "file_name").withColumn("run_id", F.col("run")),
        })
    return store.read(STAGING_TABLE).select(*STAGING_NAMES)


def withdraw_redelivered_files(staging: DataFrame, records: DataFrame, target: str) -> DataFrame:
    """Take the rows of files that were delivered twice out of the staging table in ``target``; returns that table.

    Files not loaded yet are loaded first.  Each withdrawn record takes one of its equals
    out, so the first delivery stays, and so do repeats within a file.  ``withdrawn_files``
    keeps each withdrawn file with its original and its rows, and none is withdrawn again.
    Only staged rows that have the hash of a withdrawn one are compared whole.
    """
    append_sale_batch(staging, records, target)
    store, run_id = TableStore(staging.sparkSession, target), new_run_id()
    copies = redelivered_files(records).join(store.read(LANDED_FILES).where("loaded_rows > 0").select("file_name", "loaded_rows"), "file_name")
    if store.has(WITHDRAWN_FILES):
        copies = copies.join(store.read(WITHDRAWN_FILES).select("file_name"), "file_name", "left_anti")
    copies = copies.select("file_name", "original_file_name", "loaded_rows").checkpoint()
    staged = store.read(STAGING_TABLE).select(*STAGING_NAMES)
    if copies.isEmpty():
        return staged
    gone = parsed_once(records.join(copies.select("file_name"), "file_name", "left_semi")).select(*STAGING_NAMES)
    row_hash = F.xxhash64(*STAGING_NAMES)
    hashes = gone.select(row_hash.alias("row_hash"))
    untouched = likely_among(staged, row_hash, hashes, keep=False)
    left = likely_among(staged, row_hash, hashes).exceptAll(gone)
    store.write(run_id, STAGING_TABLE, untouched.unionByName(left))
    store.write(run_id, WITHDRAWN_FILES, copies.withColumn("run_id", F.lit(run_id)), ("file_name",), "append")
    store.commit(run_id)
    return store.read(STAGING_TABLE)


def export_mart_documents(staging: DataFrame, target: str) -> DataFrame:
    """Publish the six marts as JSON documents, a collection ``documents_<mart>`` each; returns all of them.

    ``record_key`` is the mart's name and its key values joined by colons.  A document has
    a member for each column of the mart, also for NULLs, and its numbers read back as the
    same values.
    """
    store, run_id = TableStore(staging.sparkSession, target), new_run_id()
    totals = marts.SalesTotals(validated_star(staging), shared=True)
    for name, _, _ in MARTS:
        mart = marts.MART_BUILDERS[name](totals)
        document = F.to_json(F.struct(*mart.columns), {"ignoreNullFields": "false"})
        store.write(run_id, f"documents_{name}", mart.select(
            F.lit(name).alias("mart_name"), record_key(name).alias("record_key"), document.alias("document")))
    store.commit(run_id)
    return reduce(DataFrame.unionByName, [store.read(f"documents_{name}") for name, _, _ in MARTS])


def export_sales_graph(staging: DataFrame, target: str) -> DataFrame:
    """Publish the six marts as the nodes of a graph and the sales they share as its relationships.

    ``graph_nodes_<mart>`` holds the rows of a mart with their ``record_key``, and
    ``graph_relationships``, which is returned, the pairs of nodes with sales in common.
    All tables of an earlier graph are replaced at once.
    """
    store, run_id = TableStore(staging.sparkSession, target), new_run_id()
    totals = marts.SalesTotals(validated_star(staging), shared=True)
    for name, key, _ in MARTS:
        store.write(run_id, f"graph_nodes_{name}", marts.MART_BUILDERS[name](totals).select(record_key(name).alias("record_key"), "*"), key)
    store.write(run_id, "graph_relationships", relationships(totals.sales))
    store.commit(run_id)
    return store.read("graph_relationships")


def load_and_refresh(staging: DataFrame, records: DataFrame, target: str) -> DataFrame:
    """Load landed files into staging, then refresh everything from the appended staging.

    ``staging`` is the staging table as it was before any load; later loads start from
    the one published in ``target``.  The appended rows, the verdict on each file, the
    star and the marts are committed together.  A file judged before is skipped, so
    none is appended or quarantined twice, also after a restart.  When a check fails,
    neither staging nor any published table changes.  Returns ``table_name``,
    ``row_count`` (staging first, counting all its rows).
    """
    spark = staging.sparkSession
    store, run_id = TableStore(spark, target), new_run_id()
    load = _Load(store, staging, records)
    star = validated_star(load.current.unionByName(load.batch))
    load.write(run_id)
    counts = _publish_all(store, run_id, star)
    star.register()
    return _counts_frame(spark, {STAGING_TABLE: store.published_rows(STAGING_TABLE), **counts})


def incremental_star_refresh(staging: DataFrame, records: DataFrame, target: str) -> DataFrame:
    """Add the sales of new landed files to the star published in ``target``.

    Known members keep their keys, and no published row is rewritten: new members and
    sales are appended, together with the staging rows they come from, and ``v_country``
    follows.  Rows that other loads staged since the star was published are added too.
    Where ``target`` holds no star yet, or staging was replaced since, that of the current
    staging is published first.  Returns per star table ``table_name``, ``existing_rows``,
    ``added_rows`` and ``row_count``.
    """
    spark = staging.sparkSession
    store, run_id = TableStore(spark, target), new_run_id()
    if not store.has("fact_sales") or store.replaced_since(STAGING_TABLE, store.changed_at("fact_sales")):
        build_star_schema(current_staging(staging, target), target)
        store = TableStore(spark, target)
    load = _Load(store, staging, records)
    rows = load.unseen(store.changed_at("fact_sales"))
    require_clean("check_not_null", checks.staged_nulls(rows))
    existing = store.row_counts()
    star = Star(**{name: store.read(name) for name in STAR_TABLES})
    added = star_delta(star, rows).added
    require_clean("check_not_null", checks.surviving_nulls(added))
    load.write(run_id)
    counts = {name: store.write(run_id, name, added[name], STAR_SORT_KEYS[name], "append", True) for name in STAR_TABLES}
    grown = {name: df.unionByName(store.read_runs(name, [run_id])) for name, df in star.tables().items()}
    store.write(run_id, "v_country", v_country(Star(**grown)), ("country",))
    store.commit(run_id)
    return spark.createDataFrame(
        [(name, existing[name], counts[name], existing[name] + counts[name]) for name in STAR_TABLES],
        "table_name string, existing_rows bigint, added_rows bigint, row_count bigint",
    )


def _kept_state(store: TableStore) -> MartState | None:
    """What the published marts were made of, if the run that published them kept it."""
    if not store.has(TOTALS_TABLE) or store.changed_at(TOTALS_TABLE) != store.changed_at(MARTS[0][0]):
        return None
    return MartState({s.table: store.read(members_table(s)) for s in MEMBER_DIMENSIONS}, store.read(TOTALS_TABLE))


def incremental_mart_refresh(staging: DataFrame, records: DataFrame, target: str) -> DataFrame:
    """Bring the six marts in ``target`` up to date with new landed files.

    The marts then equal those of the appended staging, but known customers, products,
    stores and suppliers keep their keys and new ones get the numbers after the largest.
    Only rows staged since the marts were published are read, and added to the totals kept
    from then.  Staging is read whole only where there are no such totals: the first time,
    after a full rebuild of the marts, or after staging itself was replaced.  A file judged
    before adds nothing.  When a check fails nothing changes.  Returns what ``build_marts``
    does.
    """
    store, run_id = TableStore(staging.sparkSession, target), new_run_id()
    load = _Load(store, staging, records)
    published = store.changed_at(MARTS[0][0])
    state, rows = _kept_state(store), load.unseen(published)
    if published and load.is_empty and store.changed_at(STAGING_TABLE) <= published:
        return _mart_report(store)
    if store.replaced_since(STAGING_TABLE, published):
        rows = load.current.unionByName(load.batch)
        require_clean("check_not_null", checks.staged_nulls(rows))
        state = state_of(rows, state and state.members)
    else:
        if state is None:
            # Numbering the rows behind the published marts again gives the same keys.
            behind = store.parts_until(STAGING_TABLE, published)
            earlier = store.read_runs(STAGING_TABLE, behind).select(*STAGING_NAMES) if behind else load.current
            require_clean("check_not_null", checks.staged_nulls(earlier))
            state = state_of(earlier)
        require_clean("check_not_null", checks.staged_nulls(rows))
        state = extended(state, rows)
    require_clean("check_not_null", checks.surviving_nulls(state.members))
    load.write(run_id)
    for name, table in state.tables().items():
        store.write(run_id, name, table)
    written = {name: store.read_runs(name, [run_id]) for name in state.tables()}
    members = {s.table: written[members_table(s)] for s in MEMBER_DIMENSIONS}
    _write_marts(store, run_id, KeptTotals(MartState(members, written[TOTALS_TABLE])))
    store.commit(run_id)
    return _mart_report(store)


class NothingToRestore(RuntimeError):
    """There is no earlier publication to go back to; nothing was changed."""


def roll_back_refresh(staging: DataFrame, target: str, run_id: str | None = None) -> DataFrame:
    """Make the previous publication of the warehouse in ``target`` current again.

    Staging, star and marts go back together, and the files loaded since count as never
    loaded.  ``run_id`` names the publication to go back to (see ``mart_freshness``).
    Without it the newest one is undone; asked again right after that, the job changes
    nothing, so a stopped run can simply be started again.  Returns ``table_name`` and
    ``row_count``, staging first; ``staging`` is the table as it was before any load.
    """
    store = TableStore(staging.sparkSession, target)
    publications = {row.commit: row.run_id for row in store.commits() if row.table_name in PUBLISHED and row.restorable}
    numbers = sorted(publications)
    if run_id is not None:
        earlier = [n for n in numbers if publications[n] == run_id]
        if not earlier:
            raise NothingToRestore(f"{target} holds no publication {run_id}")
    else:
        earlier = numbers[-1:] if store.just_restored() else numbers[-2:-1]
        if not earlier:
            raise NothingToRestore(f"{target} holds no earlier publication")
    if max(row.commit for row in store.commits()) > earlier[0]:
        store.restore(new_run_id(), earlier[0])
    counts = store.row_counts()
    staged = counts[STAGING_TABLE] if STAGING_TABLE in counts else staging.count()
    return _counts_frame(store.spark, {STAGING_TABLE: staged, **{name: counts[name] for name in PUBLISHED if name in counts}})


def compact_warehouse(spark: SparkSession, target: str) -> DataFrame:
    """Merge the small files that many loads left in the warehouse in ``target``.

    No table's rows change, files loaded before still count as loaded, and the warehouse
    can still go back to its previous publication, but to none before that.  Loads may go
    on meanwhile.  Returns ``table_name``, ``row_count``, ``files_before`` and
    ``files_after``, staging first.
    """
    store = TableStore(spark, target)
    before = store.file_counts()
    sort_keys = {**STAR_SORT_KEYS, "v_country": ("country",), **{name: key for name, key, _ in MARTS}}
    store.merge_small_files(PUBLISHED, sort_keys)
    rows, after = store.row_counts(), store.file_counts()
    return spark.createDataFrame(
        [(name, rows[name], before[name], after[name]) for name in (STAGING_TABLE, *PUBLISHED) if name in before],
        "table_name string, row_count bigint, files_before bigint, files_after bigint",
    )


def mart_freshness(spark: SparkSession, target: str) -> DataFrame:
    """Which run published each table of the warehouse in ``target``, when, and how many rows it holds."""
    return TableStore(spark, target).freshness().where(F.col("table_name").isin(*PUBLISHED))
