"""The whole audit in one run: load, sweeps, contracts, seams and analyses."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlog.plans import jobs
from starlog.plans.shared import FACT_BUILDERS, SHARED_STEPS, LogFacts
from starlog.sources import store

# Result tables of one audit run, in the order they are written.
AUDIT_STEPS = {
    "movie_dim": jobs.movie_dim,
    "log_profile": jobs.log_profile,
    "value_histogram": jobs.value_histogram,
    "floor_histogram": jobs.floor_histogram,
    "band_share": jobs.band_share,
    "period_profile": jobs.period_profile,
    "period_volume": jobs.period_volume,
    "monthly_scale_mix": jobs.monthly_scale_mix,
    "late_arrivals": jobs.late_arrivals,
    "id_shape": jobs.id_shape,
    "rated_once": jobs.rated_once,
    "contract_audit": jobs.contract_audit,
    "coverage_contract": jobs.coverage_contract,
    "duplicate_keys": jobs.duplicate_keys,
    "key_uniqueness": jobs.key_uniqueness,
    "label_vocabulary": jobs.label_vocabulary,
    "vocabulary_diff": jobs.vocabulary_diff,
    "title_twins": jobs.title_twins,
    "orphan_keys": jobs.orphan_keys,
    "unrated_items": jobs.unrated_items,
    "newest_unrated": jobs.newest_unrated,
    "parts_vs_whole": jobs.parts_vs_whole,
    "genome_completeness": jobs.genome_completeness,
    "seam_edges": jobs.seam_edges,
    "time_gaps": jobs.time_gaps,
    "missing_periods": jobs.missing_periods,
    "volume_walls": jobs.volume_walls,
    "first_off_grid": jobs.first_off_grid,
    "derived_eras": jobs.derived_eras,
    "era_profile": jobs.era_profile,
    "spanning_users": jobs.spanning_users,
    "cohort_last_day": jobs.cohort_last_day,
    "cohort_end_share": jobs.cohort_end_share,
    "era_distribution": jobs.era_distribution,
    "era_fingerprint": jobs.era_fingerprint,
    "cutover_shift": jobs.cutover_shift,
    "boundary_mass": jobs.boundary_mass,
    "timestamp_bursts": jobs.timestamp_bursts,
    "most_rated": jobs.most_rated,
    "best_rated": jobs.best_rated,
    "floor_sensitivity": jobs.floor_sensitivity,
    "perfect_scores": jobs.perfect_scores,
    "activity_buckets": jobs.activity_buckets,
    "activity_concentration": jobs.activity_concentration,
    "label_avg_by_rating": jobs.label_avg_by_rating,
    "label_avg_by_item": jobs.label_avg_by_item,
    "grain_rank_shift": jobs.grain_rank_shift,
    "top_n_per_label": jobs.top_n_per_label,
    "tagged_vs_untagged": jobs.tagged_vs_untagged,
    "item_era_means": jobs.item_era_means,
    "era_shift_bands": jobs.era_shift_bands,
    "band_gradient": jobs.band_gradient,
    "scale_remap": jobs.scale_remap,
    "join_fanout": jobs.join_fanout,
}

# Steps about arrival times, which only the exports hold.
EXPORT_STEPS = ("late_arrivals",)

# Steps under way at the same time: one's last tasks and planning leave cores to the others.
STEPS_AT_ONCE = 4


def run_audit(
    spark: SparkSession, source_root: str, out_root: str, resume: bool = True
) -> DataFrame:
    """Load the exports once, then write every audit result as a table.

    Tables are loaded into ``<out_root>/tables`` (skipped when a complete
    load is already there), all steps but ``EXPORT_STEPS`` read them there, and each result goes to ``<out_root>/results/<name>``.
    With ``resume``, a result whose write completed in an earlier run into the
    same ``out_root`` is kept, so a run stopped part-way continues where it
    stopped. The rating log is counted once into the compact tables of
    ``<out_root>/facts`` (see plans.shared), and every step that can be
    answered from them reads those instead of the log. ``STEPS_AT_ONCE`` steps run
    side by side. Returns one row per result: table_name, n_rows, path.
    """
    out_root = out_root.rstrip("/")
    store.load_tables(spark, source_root, f"{out_root}/tables")
    tables = store.LoadedTables(spark, f"{out_root}/tables")
    facts = LogFacts(spark, tables.ratings, f"{out_root}/facts")

    def write(name: str) -> DataFrame:
        path = f"{out_root}/results/{name}"
        if not (resume and store.is_complete(spark, path)):
            shared = SHARED_STEPS.get(name)
            source = source_root if name in EXPORT_STEPS else tables
            result = AUDIT_STEPS[name](spark, source) if shared is None else shared(tables, facts)
            store.table_sink(result, path)
        return store.read_stored(spark, path).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows", F.lit(path).alias("path")
        )

    with ThreadPoolExecutor(STEPS_AT_ONCE) as pool:
        # The shared tables come first, so that no two steps write the same one.
        list(pool.map(facts.__getitem__, FACT_BUILDERS))
        return reduce(DataFrame.unionByName, pool.map(write, AUDIT_STEPS))
