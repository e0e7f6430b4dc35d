"""Named queries of clustering, projection, sampling and the merge tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.operators import reports, selections
from cohortlens.operators.kmeans import assign, kmeans, many_centres
from cohortlens.operators.pca import fit_pca, loadings_table, project
from cohortlens.operators.quality import cluster_centres
from cohortlens.operators.sampling import sample_rows
from cohortlens.operators.ward import cut_tree, ward_tree
from cohortlens.plans.stages import BuyerStages
from cohortlens.plans.workflow import EXPORT_COLUMNS, run_segmentation
from cohortlens.session import staged, work_dir
from cohortlens.sources import sinks


# -- projection -------------------------------------------------------------

def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every buyer row on the first two principal axes."""
    st = BuyerStages(spark, data_dir)
    fit = fit_pca(st.scaled_stable, "scaled", 2)
    return st.scaled_stable.select(
        "client_id",
        project(F.col("scaled"), fit, 0).alias("pca1"),
        project(F.col("scaled"), fit, 1).alias("pca2"),
    )


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two principal axes, their eigenvalues and explained shares."""
    st = BuyerStages(spark, data_dir)
    fit = fit_pca(st.scaled_stable, "scaled", 2)
    return loadings_table(st.scaled_stable, fit, st.space.names)


def pca_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Principal-axis points labelled with the stand-in segment."""
    st = BuyerStages(spark, data_dir)
    fit = fit_pca(st.scaled_stable, "scaled", 2)
    return st.scaled_standin.select(
        F.col("cluster_label").alias("label"), "client_id",
        project(F.col("scaled"), fit, 0).alias("pca1"),
        project(F.col("scaled"), fit, 1).alias("pca2"),
    )


def selection_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points of both scatter charts for every view of the saved selections.

    Selections of equal terms share a view; which one belongs to which is written as a table."""
    st = BuyerStages(spark, data_dir)
    selections.selection_views(st.selections).write.parquet(f"{work_dir(spark, 'selection-views')}/table")
    fit = fit_pca(st.scaled_stable, "scaled", 2)
    return selections.rows_per_view(
        st.scaled_standin, selections.view_index(st.standin_labeled, st.selections), "client_id",
        F.col("cluster_label").alias("label"), "age", (F.col("avg_sale_price") / 1000.0).alias("price_k"),
        project(F.col("scaled"), fit, 0).alias("pca1"), project(F.col("scaled"), fit, 1).alias("pca2"),
    )


# -- sampling and k-means ---------------------------------------------------------

def buyer_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded sample of exactly 300 scaled rows, without replacement."""
    st = BuyerStages(spark, data_dir)
    return sample_rows(st.scaled.select("client_id", "scaled"), st.config.sample_size, st.config.seed)


def kmeans_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """k = 4 clusters from the best of 15 seeded restarts, with each row's
    squared distance to its centre."""
    st = BuyerStages(spark, data_dir)
    cfg = st.config
    fit = kmeans(st.scaled_stable, "scaled", st.space.width, cfg.k, cfg.n_init, cfg.seed,
                 cfg.max_iter)
    return assign(st.scaled_stable, "scaled", fit.centres).select(
        "client_id", "cluster", "sq_distance"
    )


def segment_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole batch run; scored buyers and the summary are also written
    under the shared folder, and the k sweep is computed."""
    result = run_segmentation(
        BuyerStages(spark, data_dir), sweep=True, output_dir=work_dir(spark, "segment_buyers")
    )
    return result.scored_columns


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named profile of the four k-means segments, also written as CSV."""
    result = run_segmentation(BuyerStages(spark, data_dir), sweep=False)
    sinks.write_summary(result.summary, f"{work_dir(spark, 'segment_summary')}/cluster_summary")
    return result.summary


def short_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve columns of every scored buyer, also written as CSV."""
    result = run_segmentation(BuyerStages(spark, data_dir), sweep=False)
    out = result.scored.select(*EXPORT_COLUMNS)
    sinks.export_columns(out, EXPORT_COLUMNS, f"{work_dir(spark, 'short_export')}/export")
    return out


def segment_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre of each k-means segment per feature, scaled and in original units."""
    st = BuyerStages(spark, data_dir)
    result = run_segmentation(st, sweep=False)
    width = st.space.width
    scaled_c = cluster_centres(result.scored, "scaled", "cluster", width)
    raw_c = cluster_centres(result.scored, "features", "cluster", width).select(
        "cluster", F.col("centre").alias("raw")
    )
    names = F.array(*[F.lit(n) for n in st.space.names])
    return scaled_c.join(raw_c, "cluster").select(
        "cluster", F.posexplode("centre").alias("position", "centre"), "raw"
    ).select(
        "cluster", F.col("position").cast("int"),
        F.element_at(names, F.col("position") + 1).alias("name"),
        "centre", F.element_at("raw", F.col("position") + 1).alias("mean_value"),
    )


def k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inertia and silhouette of the best k-means fit for k = 2..8."""
    result = run_segmentation(BuyerStages(spark, data_dir), sweep=True)
    return result.sweep


# -- merge tree -------------------------------------------------------------------

def _sample_leaves(st: BuyerStages) -> DataFrame:
    drawn = sample_rows(st.scaled_stable.select("client_id", "scaled"),
                        st.config.sample_size, st.config.seed)
    order = Window.orderBy("client_id", "scaled")
    return drawn.select(
        (F.row_number().over(order) - 1).cast("long").alias("leaf"),
        F.lit(1).cast("long").alias("size"), F.col("scaled").alias("centroid"),
    )


def ward_tree_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ward merge tree of the 300 sampled rows."""
    return ward_tree(_sample_leaves(BuyerStages(spark, data_dir)))


def micro_clusters(st: BuyerStages) -> tuple[DataFrame, DataFrame]:
    """(leaves, membership): every row as its own leaf when there are at most
    ``max_leaves`` rows, else k-means micro-clusters weighted by their size."""
    scaled = st.scaled_stable
    n = scaled.count()
    cap = st.config.max_leaves
    if n <= cap:
        order = Window.orderBy("client_id", "scaled")
        member = scaled.select(
            "client_id", "scaled", (F.row_number().over(order) - 1).cast("long").alias("leaf")
        ).checkpoint()
        leaves = member.select("leaf", F.lit(1).cast("long").alias("size"),
                               F.col("scaled").alias("centroid"))
        return leaves, member.select("client_id", "leaf")
    centres = many_centres(scaled, "scaled", cap, st.config.seed)
    member = staged(assign(scaled.select("client_id", "scaled"), "scaled", centres, "micro", "micro_d"), "micro-clusters")
    grouped = cluster_centres(member, "scaled", "micro", st.space.width)
    renumber = Window.orderBy("cluster")
    leaves = grouped.select(
        (F.row_number().over(renumber) - 1).cast("long").alias("leaf"),
        F.col("cluster").alias("micro"), F.col("clients").cast("long").alias("size"),
        F.col("centre").alias("centroid"),
    ).checkpoint()
    membership = member.join(F.broadcast(leaves.select("micro", "leaf")), "micro").select(
        "client_id", "leaf"
    )
    return leaves.select("leaf", "size", "centroid"), membership


def ward_tree_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ward merge tree over all rows, via weighted micro-clusters when large."""
    leaves, _ = micro_clusters(BuyerStages(spark, data_dir))
    return ward_tree(leaves)


def tree_cut_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each buyer row's group after cutting the full tree below 0.6 of its top height."""
    st = BuyerStages(spark, data_dir)
    leaves, membership = micro_clusters(st)
    n_leaves = leaves.count()
    groups = cut_tree(ward_tree(leaves), n_leaves, st.config.cut_fraction)
    return membership.join(F.broadcast(groups), "leaf").select("client_id", "leaf", "group")


# -- dashboard ---------------------------------------------------------------------

def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recomputes what the dashboard shows and keeps it as tables under the
    shared folder: (artifact, path, rows)."""
    st = BuyerStages(spark, data_dir)
    result = run_segmentation(st, sweep=True)
    base = work_dir(spark, "dashboard")
    artifacts = {
        "scored_buyers": result.scored_columns,
        "segment_summary": result.summary,
        "features": result.scored.select("client_id", "features", "scaled"),
        "merge_tree": ward_tree(_sample_leaves(st)),
        "k_sweep": result.sweep,
    }
    out = []
    for name, df in artifacts.items():
        path = f"{base}/{name}"
        df.write.parquet(path)
        out.append((name, path))
    counted = [spark.read.parquet(p).select(F.lit(n).alias("artifact"), F.lit(p).alias("path"))
               for n, p in out]
    union = counted[0]
    for c in counted[1:]:
        union = union.unionByName(c)
    return union.groupBy("artifact", "path").agg(F.count(F.lit(1)).alias("rows"))


def dashboard_filtered_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per saved selection, the filtered views of the k-means segments, in
    long form: (selection_id, view, key, label, clients, rank)."""
    st = BuyerStages(spark, data_dir)
    scored = run_segmentation(st, sweep=False).scored_columns
    sel = st.selections
    labels = list(st.config.price_rank_names)
    cfg = st.config

    def shape(df, view, key=None, label=None, rank=None):
        return df.select(
            "selection_id", F.lit(view).alias("view"),
            (F.col(key) if key else F.lit(None)).cast("string").alias("key"),
            (F.col(label) if label else F.lit(None)).cast("string").alias("label"),
            F.col("clients").cast("long"),
            (F.col(rank) if rank else F.lit(None)).cast("int").alias("rank"),
        )

    parts = [
        shape(selections.selection_counts(scored, sel), "count"),
        shape(selections.selection_top_values(scored, sel, "country", cfg.top_countries),
              "top_country", "country", rank="rank"),
        shape(selections.selection_crosstab(scored, sel, "loan_applied", labels),
              "loan_mix", "loan_applied", "label"),
        shape(selections.selection_crosstab(scored, sel, "acquisition_purpose", labels),
              "purpose_mix", "acquisition_purpose", "label"),
        shape(selections.selection_top_values(scored, sel, "referral_channel", None),
              "referral", "referral_channel", rank="rank"),
    ]
    breakdown = selections.selection_country_segments(
        scored, sel, labels, cfg.top_country_breakdown
    )
    parts.append(shape(
        breakdown.unpivot(["selection_id", "rank", "country"],
                          [reports.segment_column_name(v) for v in labels], "label", "clients"),
        "country_segment", "country", "label", "rank",
    ))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union

