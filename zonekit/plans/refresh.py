"""The buffer refresh: every derived column of the project buffer table,
computed from the original buffers and the source layers.

No stage reads another stage's output, so every summary is computed from the
original buffers independently and the table is assembled once.  The spatial
work is one join per source layer against one shared index of the buffers
(nine joins for the twenty-eight columns); each join is reduced per buffer in
one aggregate, pooled per ``project_id`` and written back by key.

Summaries are pooled on the project id alone,
so buffers that share an id share every pooled value, a feature meeting two of
them counts twice, and buffers with a NULL id never join back and keep their
old values (the call counts excepted, which every buffer receives).
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import (
    FORCE_MAIN,
    HIGH_PRIORITY,
    LOW_PRIORITY,
    NO_RATING,
    PUMP_STATION,
    SANITARY,
    STORM,
    UNKNOWN_MAINTAINER,
    UNKNOWN_MATERIAL,
    RefreshConfig,
)
from ..functions.geometry import line_length
from ..functions.text import blank_label, text_equals
from ..functions.timeutil import ts_literal
from ..operators.ranking import desc_key, first_by, most_frequent, top_value
from ..operators.spatial_join import SpatialIndex
from ..operators.updates import set_where, update_from
from ..sources.schemas import DERIVED_NAMES
from ..sources.tables import Sources
from ..sources.workspace import new_folder, written
from . import staging, summaries

ZONE_KEYS = ["objectid", "project_id"]
_EPOCH = datetime(1970, 1, 1)


def _zero(c: Column) -> Column:
    return F.coalesce(c, F.lit(0)).cast("long")


def choose_list_rows(lst: DataFrame, value_cols: list[str]) -> DataFrame:
    """One row per ``project_id`` of a project list: the latest ``modified_at``
    (undated last), then the smallest ``project_name`` with NULL first.  Exact
    copies count as one row.  An aggregate, not a sort, so an id listed very
    many times is reduced map-side."""
    micros = F.timestamp_diff("MICROSECOND", ts_literal(_EPOCH), F.col("modified_at"))
    name = F.col("project_name")
    chosen = first_by(
        F.struct(*[F.col(c) for c in value_cols]),
        desc_key(micros.cast("double")),
        name.isNotNull(),
        name,
    )
    return lst.groupBy("project_id").agg(chosen.alias("_row")).select(
        "project_id", *[F.col(f"_row.{c}").alias(c) for c in value_cols]
    )


def pool(zone_keys: DataFrame, per_zone: DataFrame, aggs: dict[str, Column]) -> DataFrame:
    """Per non-NULL ``project_id``: ``aggs`` over all of the id's buffers, with
    the per-buffer figures of ``per_zone`` (NULL for buffers meeting nothing)."""
    z = zone_keys.where(F.col("project_id").isNotNull()).select(*ZONE_KEYS)
    j = z.join(per_zone.drop("project_id"), "objectid", "left")
    return j.groupBy("project_id").agg(*[e.alias(n) for n, e in aggs.items()])


# Pooled figures over per-buffer summaries; a buffer meeting nothing has NULL
# figures.  The stale counts add one for every such buffer: a buffer meeting
# nothing counts as one undated inspection.
def inspection_aggregates(matched_only: bool = False) -> dict[str, Column]:
    def stale(prefix: str) -> Column:
        padded = F.lit(0) if matched_only else F.count_if(_zero(F.col(f"{prefix}_pairs")) == 0)
        return (_zero(F.sum(F.col(f"{prefix}_stale"))) + padded).cast("long")

    return {
        "sani_max_rating": F.coalesce(F.max("sani_max"), F.lit(NO_RATING)),
        "sani_stale_count": stale("sani"),
        "sani_ii_count": _zero(F.sum("sani_ii")),
        "sani_defect_count": _zero(F.sum("sani_defect")),
        "storm_max_rating": F.coalesce(F.max("storm_max"), F.lit(NO_RATING)),
        "storm_stale_count": stale("storm"),
    }


def request_call_counts(
    groups: DataFrame, named_only: bool = False, by: tuple[str, ...] = ("project_id",)
) -> DataFrame:
    """Per project id (or ``by``) from ``(*by, lob_key, pairs)`` groups: the
    'Sanitary' group's pairs, else (unless ``named_only``) the uncategorised
    group's, else 0; likewise for 'Storm'."""
    lob = F.col("lob_key")

    def group(cond: Column) -> Column:
        return F.sum(F.when(cond, F.col("pairs")))

    per = groups.groupBy(*by).agg(
        group(lob == SANITARY).alias("_s"), group(lob == STORM).alias("_t"), group(lob.isNull()).alias("_n")
    )
    fallback = F.lit(None) if named_only else F.col("_n")
    return per.select(
        *by,
        _zero(F.coalesce(F.col("_s"), fallback)).alias("sani_call_count"),
        _zero(F.coalesce(F.col("_t"), fallback)).alias("storm_call_count"),
    )


class ZoneRefresh:
    """All stages of the refresh over one data folder.

    Sources are read lazily with their declared schemas; the buffers' spatial
    index and each layer's per-buffer summary are built once and shared by
    every stage that needs them.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        config: RefreshConfig = RefreshConfig(),
        one_join: bool = False,
        tables: dict[str, DataFrame] | None = None,
        pairs: DataFrame | None = None,
    ):
        """``one_join`` joins the buffers once with the union of all layers and
        derives every per-buffer summary from that; a full refresh uses it,
        single-stage jobs join only the layer they need.  ``tables`` replaces
        some source tables with DataFrames.  ``pairs`` gives what :meth:`layer_pairs`
        would find, for these buffers and perhaps others, in place of that join."""
        self.spark = spark
        self.cfg = config
        self.src = Sources(spark, data_dir, tables)
        self.one_join = one_join
        self.pairs = pairs

    def _keep(self, df: DataFrame) -> DataFrame:
        """In a full refresh, write a per-buffer summary once to the shared
        checkpoint folder; a single-stage job reads it once and keeps it lazy.

        A summary is buffer-sized however large its layer, and several outputs
        read it with different columns, which would otherwise repeat the
        layer's spatial join.  Reading it back also cuts the lineage: the plans
        built on it stay small, and a lost executor's share is re-read rather
        than recomputed from the layer scan.
        """
        if not self.one_join:
            return df
        path = new_folder(self.spark, "summaries")
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    # ----------------------------------------------------------------- inputs
    @cached_property
    def zones(self) -> DataFrame:
        return self.src["project_buffers"]

    @cached_property
    def zone_keys(self) -> DataFrame:
        return self.zones.select(*ZONE_KEYS)

    @cached_property
    def index(self) -> SpatialIndex:
        return SpatialIndex.build(self.zones.select(*ZONE_KEYS, "shape"), self.cfg.grid)

    def _staged_inspections(self, network: str | None) -> DataFrame:
        return staging.inspections(self.src["tv_inspections"], self.cfg, network)

    # ------------------------------------------------------ per-buffer joins
    def layer_pairs(self) -> DataFrame:
        """Every buffer and feature of any layer that meet, from a single spatial join: the
        buffer's keys, the feature's id and layer and what the refresh reads of it."""
        cfg = self.cfg
        col = F.col
        insp = self._staged_inspections(None)
        lines_s = self.src["sani_lines"]
        lines_t = self.src["storm_lines"]
        layers = [
            summaries.unified_layer(
                insp.where(text_equals(col("network"), SANITARY)), "sani_insp", "inspection_id",
                rating=col("rating"), stale=col("stale"), ii=col("infiltration_count"), defect=col("structural_count"),
            ),
            summaries.unified_layer(
                insp.where(text_equals(col("network"), STORM)), "storm_insp", "inspection_id",
                rating=col("rating"), stale=col("stale"),
            ),
            summaries.unified_layer(
                lines_s, "sani_lines", "facility_id", k1=F.rtrim(col("maintainer")), k2=F.rtrim(col("material")),
                length_ft=line_length(col("shape")), flag=text_equals(col("line_type"), FORCE_MAIN),
            ),
            summaries.unified_layer(
                lines_t, "storm_lines", "facility_id", k1=F.rtrim(col("maintainer")), k2=F.rtrim(col("material")),
                length_ft=line_length(col("shape")),
            ),
            summaries.unified_layer(
                self.src["sani_structures"], "sani_structures", "facility_id",
                flag=text_equals(col("structure_type"), PUMP_STATION),
            ),
            summaries.unified_layer(self.src["storm_structures"], "storm_structures", "facility_id"),
            summaries.unified_layer(self.capital, "capital", "project_ref"),
            summaries.unified_layer(
                staging.staged_requests(self.src["work_requests"], cfg), "requests", "request_id",
                k1=F.rtrim(col("line_of_business")),
            ),
            summaries.unified_layer(
                staging.priority_lines(self.src["priority_lines"], cfg), "priority", "conduit_id",
                hi=text_equals(col("priority"), HIGH_PRIORITY), lo=text_equals(col("priority"), LOW_PRIORITY),
            ),
        ]
        return summaries.unified_pairs(self.index, layers)

    @cached_property
    def unified(self) -> DataFrame:
        """Every layer's per-buffer figures."""
        if self.pairs is None:
            return self._keep(summaries.unified_stats(self.layer_pairs()))
        own = self.pairs.drop("project_id").join(self.zone_keys, "objectid")
        return self._keep(summaries.unified_stats(own))

    def _view(self, layer: str) -> DataFrame:
        return self.unified.where(F.col("layer") == layer)

    def _lines_view(self, layer: str) -> DataFrame:
        return self._view(layer).select(
            *ZONE_KEYS,
            F.col("k1").alias("maintainer_key"),
            F.col("k2").alias("material_key"),
            "pairs",
            "length_ft",
            F.col("flagged").alias("force_main_pairs"),
        )

    @cached_property
    def inspection_stats(self) -> DataFrame:
        """Both networks from one join, for the full refresh."""
        if self.one_join:
            s, t = self._view("sani_insp"), self._view("storm_insp")
            s = s.select(
                "objectid", F.col("pairs").alias("sani_pairs"), F.col("max_rating").alias("sani_max"),
                F.col("stale").alias("sani_stale"), F.col("ii").alias("sani_ii"), F.col("defect").alias("sani_defect"),
            )
            t = t.select(
                "objectid", F.col("pairs").alias("storm_pairs"), F.col("max_rating").alias("storm_max"),
                F.col("stale").alias("storm_stale"),
            )
            return s.join(t, "objectid", "full")
        return self._keep(summaries.inspection_stats(self.index, self._staged_inspections(None)))

    def network_inspection_stats(self, network: str) -> DataFrame:
        return summaries.inspection_stats(self.index, self._staged_inspections(network))

    @cached_property
    def sani_line_groups(self) -> DataFrame:
        if self.one_join:
            return self._lines_view("sani_lines")
        return self._keep(summaries.line_groups(self.index, self.src["sani_lines"]))

    @cached_property
    def storm_line_groups(self) -> DataFrame:
        if self.one_join:
            return self._lines_view("storm_lines")
        return self._keep(summaries.line_groups(self.index, self.src["storm_lines"]))

    @cached_property
    def sani_point_stats(self) -> DataFrame:
        if self.one_join:
            return self._view("sani_structures").select(*ZONE_KEYS, "pairs", F.col("flagged").alias("pump_pairs"))
        return self._keep(summaries.point_stats(self.index, self.src["sani_structures"]))

    @cached_property
    def storm_point_stats(self) -> DataFrame:
        if self.one_join:
            return self._view("storm_structures").select(*ZONE_KEYS, "pairs")
        return self._keep(summaries.feature_count(self.index, self.src["storm_structures"]))

    @cached_property
    def capital(self) -> DataFrame:
        return staging.capital_boundaries(
            self.src["project_boundaries"], self.src["project_registry"], self.cfg
        )

    @cached_property
    def capital_stats(self) -> DataFrame:
        if self.one_join:
            return self._view("capital").select(*ZONE_KEYS, "pairs")
        return self._keep(summaries.feature_count(self.index, self.capital))

    @cached_property
    def request_groups(self) -> DataFrame:
        if self.one_join:
            return self._view("requests").select(*ZONE_KEYS, F.col("k1").alias("lob_key"), "pairs")
        return self._keep(
            summaries.request_groups(self.index, staging.staged_requests(self.src["work_requests"], self.cfg))
        )

    @cached_property
    def priority_stats(self) -> DataFrame:
        if self.one_join:
            return self._view("priority").select(*ZONE_KEYS, "hi", "lo")
        return self._keep(
            summaries.priority_stats(self.index, staging.priority_lines(self.src["priority_lines"], self.cfg))
        )

    def release(self) -> None:
        """Drop the kept buffer index once the results built on it are written."""
        if "index" in self.__dict__:
            self.index.release()

    # ------------------------------------------------------------ write-back
    def _written(self, cols: list[str], pooled: DataFrame) -> DataFrame:
        """Buffers with ``cols`` taken from ``pooled`` by project id; NULL ids keep theirs."""
        base = self.zones.select(*ZONE_KEYS, *cols)
        return update_from(base, pooled, "project_id", {c: c for c in cols})

    # ---------------------------------------------------------------- stages
    def county_rows(self) -> DataFrame:
        return choose_list_rows(
            self.src["county_projects"], ["project_name", "design_start", "construction_start"]
        )

    def storm_rows(self) -> DataFrame:
        return choose_list_rows(self.src["storm_projects"], ["project_name"])

    def sync_county_projects(self) -> DataFrame:
        cols = ["project_name", "design_start", "construction_start"]
        base = self.zones.select(*ZONE_KEYS, "project_type", *cols)
        out = update_from(
            base,
            self.county_rows(),
            "project_id",
            {c: c for c in cols},
            where=text_equals(F.col("project_type"), self.cfg.county_type),
        )
        return out.select(*ZONE_KEYS, *cols)

    def sync_storm_projects(self) -> DataFrame:
        base = self.zones.select(*ZONE_KEYS, "project_type", "project_name")
        out = update_from(
            base,
            self.storm_rows(),
            "project_id",
            {"project_name": "project_name"},
            where=text_equals(F.col("project_type"), self.cfg.storm_type),
        )
        return out.select(*ZONE_KEYS, "project_name")

    def sani_inspection_summary(self) -> DataFrame:
        aggs = {k: v for k, v in inspection_aggregates().items() if k.startswith("sani")}
        pooled = pool(self.zone_keys, self.network_inspection_stats(SANITARY), aggs)
        return self._written(list(aggs), pooled)

    def storm_inspection_summary(self) -> DataFrame:
        aggs = {k: v for k, v in inspection_aggregates().items() if k.startswith("storm")}
        pooled = pool(self.zone_keys, self.network_inspection_stats(STORM), aggs)
        return self._written(list(aggs), pooled)

    def stale_counts_matched_only(self) -> DataFrame:
        aggs = {
            k: v
            for k, v in inspection_aggregates(matched_only=True).items()
            if k in ("sani_stale_count", "storm_stale_count")
        }
        pooled = pool(self.zone_keys, self.inspection_stats, aggs)
        return self._written(list(aggs), pooled)

    def _count_stage(self, per_zone: DataFrame, out: str) -> DataFrame:
        pooled = pool(self.zone_keys, per_zone, {out: _zero(F.sum("pairs"))})
        return self._written([out], pooled)

    def sani_line_count(self) -> DataFrame:
        return self._count_stage(summaries.line_stats(self.sani_line_groups), "sani_line_count")

    def storm_line_count(self) -> DataFrame:
        return self._count_stage(summaries.line_stats(self.storm_line_groups), "storm_line_count")

    def sani_structure_count(self) -> DataFrame:
        return self._count_stage(self.sani_point_stats, "sani_structure_count")

    def storm_structure_count(self) -> DataFrame:
        return self._count_stage(self.storm_point_stats, "storm_structure_count")

    def capital_project_count(self) -> DataFrame:
        return self._count_stage(self.capital_stats, "cip_project_count")

    def priority_line_counts(self) -> DataFrame:
        aggs = {
            "hi_priority_line_count": _zero(F.sum("hi")),
            "lo_priority_line_count": _zero(F.sum("lo")),
        }
        return self._written(list(aggs), pool(self.zone_keys, self.priority_stats, aggs))

    def request_counts_per_project(self, named_only: bool = False) -> DataFrame:
        """Per project id, sanitary and storm call counts of recent requests."""
        groups = self.request_groups.where(F.col("project_id").isNotNull())
        return request_call_counts(groups, named_only)

    def work_request_counts(self, named_only: bool = False) -> DataFrame:
        """Every buffer is written: ids meeting nothing, and NULL ids, get 0."""
        per = self.request_counts_per_project(named_only)
        j = self.zone_keys.join(per, "project_id", "left")
        return j.select(
            *ZONE_KEYS, _zero(F.col("sani_call_count")).alias("sani_call_count"),
            _zero(F.col("storm_call_count")).alias("storm_call_count"),
        )

    # ---- dominant maintainer and material
    def attribute_groups(self, network: str) -> DataFrame:
        """Per project id, maintainer and material (trailing spaces removed, case
        kept, NULL and blank apart): line pairs and whole length.  An id whose
        buffers meet no line has one row of NULLs and zeros."""
        groups = self.sani_line_groups if network == "sani" else self.storm_line_groups
        per = (
            groups.where(F.col("project_id").isNotNull())
            .groupBy("project_id", "maintainer_key", "material_key")
            .agg(F.sum("pairs").alias("line_pairs"), F.sum("length_ft").alias("length_ft"))
        )
        ids = self.zone_keys.where(F.col("project_id").isNotNull()).select("project_id").distinct()
        both = ids.join(per, "project_id", "left").withColumns(
            {"line_pairs": F.coalesce("line_pairs", F.lit(0)), "length_ft": F.coalesce("length_ft", F.lit(0.0))}
        )
        return both.select(
            "*",
            blank_label(F.col("maintainer_key"), UNKNOWN_MAINTAINER).alias("maintainer_label"),
            blank_label(F.col("material_key"), UNKNOWN_MATERIAL).alias("material_label"),
        )

    def primary_attributes_per_project(self, network: str, corrected: bool = False) -> DataFrame:
        """The default ranking: the maintainer label on the most summary
        rows, and the material label of the single longest summary row.  The
        corrected ranking counts line pairs per maintainer and sums lengths per
        material.  Ties go to the smaller label; lengths compare at 0.001 ft."""
        # Both rankings read the groups, which are few; the pipes are joined once.
        g = written(self.attribute_groups(network), "attribute-groups")
        if corrected:
            by_m = g.groupBy("project_id", "maintainer_label").agg(F.sum("line_pairs").alias("_n"))
            maint = top_value(by_m, ["project_id"], "maintainer_label", F.col("_n"), "maintainer")
            by_t = g.groupBy("project_id", "material_label").agg(F.sum("length_ft").alias("_l"))
            mat = top_value(by_t, ["project_id"], "material_label", F.col("_l"), "material", round_to=3)
        else:
            maint = most_frequent(g, ["project_id"], "maintainer_label", "maintainer")
            mat = top_value(g, ["project_id"], "material_label", F.col("length_ft"), "material", round_to=3)
        return maint.join(mat, "project_id").select(
            "project_id",
            F.col("maintainer").alias(f"{network}_primary_maintainer"),
            F.col("material").alias(f"{network}_primary_material"),
        )

    def primary_attributes(self, network: str, corrected: bool = False) -> DataFrame:
        cols = [f"{network}_primary_maintainer", f"{network}_primary_material"]
        return self._written(cols, self.primary_attributes_per_project(network, corrected))

    # ---- per-buffer flags and links
    def _flag(self, count: Column, qualifying: DataFrame, old: str) -> Column:
        """'Yes' or 'No' by whether any qualifying feature meets the buffer; when
        no feature qualifies at all the old value stays."""
        yes_no = F.when(_zero(count) > 0, F.lit("Yes")).otherwise(F.lit("No"))
        return F.when(qualifying.exists(), yes_no).otherwise(F.col(old))

    def has_pump_station(self) -> DataFrame:
        pumps = staging.pump_stations(self.src["sani_structures"])
        stats = summaries.point_stats(self.index, pumps).select("objectid", "pump_pairs")
        j = self.zones.select("objectid", "has_pump_station").join(stats, "objectid", "left")
        return j.select("objectid", self._flag(F.col("pump_pairs"), pumps, "has_pump_station").alias("has_pump_station"))

    def has_force_main(self) -> DataFrame:
        mains = staging.force_mains(self.src["sani_lines"])
        stats = summaries.feature_count(self.index, mains).select("objectid", "pairs")
        j = self.zones.select("objectid", "has_force_main").join(stats, "objectid", "left")
        return j.select("objectid", self._flag(F.col("pairs"), mains, "has_force_main").alias("has_force_main"))

    def link_columns(self) -> dict[str, Column]:
        """The four detail report links: root, report name, then the id in plain
        decimal and the type with spaces as %20.  NULL id or type gives NULL."""
        pid = F.col("project_id").cast("string")
        ptype = F.replace(F.col("project_type"), F.lit(" "), F.lit("%20"))
        return {
            col: F.concat(
                F.lit(self.cfg.report_root + name + "&SharePointId="), pid, F.lit("&ProjectType="), ptype
            )
            for col, name in self.cfg.report_names
        }

    def detail_report_links(self) -> DataFrame:
        links = self.link_columns()
        return self.zones.select(*ZONE_KEYS, *[e.alias(c) for c, e in links.items()])

    # ----------------------------------------------------------- full refresh
    def per_zone_wide(self) -> DataFrame:
        """Every per-buffer figure of the nine layer joins on one row per buffer."""
        if self.one_join:
            return self._wide_from_unified()
        parts = [
            self.inspection_stats,
            summaries.line_stats(self.sani_line_groups).select(
                "objectid", F.col("pairs").alias("sl_pairs"), F.col("force_main_pairs").alias("sl_force")
            ),
            summaries.line_stats(self.storm_line_groups).select("objectid", F.col("pairs").alias("tl_pairs")),
            self.sani_point_stats.select(
                "objectid", F.col("pairs").alias("ss_pairs"), F.col("pump_pairs").alias("ss_pumps")
            ),
            self.storm_point_stats.select("objectid", F.col("pairs").alias("ts_pairs")),
            self.capital_stats.select("objectid", F.col("pairs").alias("cip_pairs")),
            self.priority_stats.select("objectid", "hi", "lo"),
        ]
        wide = self.zone_keys
        for p in parts:
            wide = wide.join(p.drop("project_id"), "objectid", "left")
        return wide

    def _wide_from_unified(self) -> DataFrame:
        """``per_zone_wide`` from the single-join summary: one conditional
        aggregate over its rows instead of a join per layer."""
        layer = F.col("layer")

        def total(name: str, col: str) -> Column:
            return F.sum(F.when(layer == name, F.col(col)))

        figures = self.unified.groupBy("objectid").agg(
            total("sani_insp", "pairs").alias("sani_pairs"),
            F.max(F.when(layer == "sani_insp", F.col("max_rating"))).alias("sani_max"),
            total("sani_insp", "stale").alias("sani_stale"),
            total("sani_insp", "ii").alias("sani_ii"),
            total("sani_insp", "defect").alias("sani_defect"),
            total("storm_insp", "pairs").alias("storm_pairs"),
            F.max(F.when(layer == "storm_insp", F.col("max_rating"))).alias("storm_max"),
            total("storm_insp", "stale").alias("storm_stale"),
            total("sani_lines", "pairs").alias("sl_pairs"),
            total("sani_lines", "flagged").alias("sl_force"),
            total("storm_lines", "pairs").alias("tl_pairs"),
            total("sani_structures", "pairs").alias("ss_pairs"),
            total("sani_structures", "flagged").alias("ss_pumps"),
            total("storm_structures", "pairs").alias("ts_pairs"),
            total("capital", "pairs").alias("cip_pairs"),
            total("priority", "hi").alias("hi"),
            total("priority", "lo").alias("lo"),
        )
        return self.zone_keys.join(figures, "objectid", "left")

    def refreshed(self, corrected: bool = False) -> DataFrame:
        """The refreshed buffer table: same rows and columns as the input, the
        28 derived columns recomputed.  ``corrected`` switches to the alternative
        rules (lines per maintainer, length per material, no stale count for
        buffers meeting nothing, no uncategorised call fallback)."""
        wide = self.per_zone_wide()
        insp = inspection_aggregates()
        if corrected:
            matched = inspection_aggregates(matched_only=True)
            insp["sani_stale_count"] = matched["sani_stale_count"]
            insp["storm_stale_count"] = matched["storm_stale_count"]
        aggs = {
            **insp,
            "sani_line_count": _zero(F.sum("sl_pairs")),
            "sani_structure_count": _zero(F.sum("ss_pairs")),
            "storm_line_count": _zero(F.sum("tl_pairs")),
            "storm_structure_count": _zero(F.sum("ts_pairs")),
            "cip_project_count": _zero(F.sum("cip_pairs")),
            "hi_priority_line_count": _zero(F.sum("hi")),
            "lo_priority_line_count": _zero(F.sum("lo")),
        }
        per_project = (
            wide.where(F.col("project_id").isNotNull())
            .groupBy("project_id")
            .agg(*[e.alias(n) for n, e in aggs.items()])
            .join(self.primary_attributes_per_project("sani", corrected), "project_id", "left")
            .join(self.primary_attributes_per_project("storm", corrected), "project_id", "left")
        )
        pooled_cols = [c for c in per_project.columns if c != "project_id"]
        calls = self.request_counts_per_project(named_only=corrected)

        # Calls are written on every buffer: ids meeting no request, and NULL
        # ids, read 0.
        calls = calls.select(
            "project_id", F.col("sani_call_count").alias("_sc"), F.col("storm_call_count").alias("_tc")
        )
        zones = self.zones.join(wide.select("objectid", "sl_force", "ss_pumps"), "objectid", "left").join(
            calls, "project_id", "left"
        )
        out = update_from(zones, per_project, "project_id", {c: c for c in pooled_cols})
        pumps = staging.pump_stations(self.src["sani_structures"])
        mains = staging.force_mains(self.src["sani_lines"])
        out = set_where(
            out,
            {
                "sani_call_count": _zero(F.col("_sc")),
                "storm_call_count": _zero(F.col("_tc")),
                "has_pump_station": self._flag(F.col("ss_pumps"), pumps, "has_pump_station"),
                "has_force_main": self._flag(F.col("sl_force"), mains, "has_force_main"),
                **self.link_columns(),
            },
        )
        county = self.county_rows()
        storm = self.storm_rows()
        out = update_from(
            out,
            county,
            "project_id",
            {c: c for c in ("project_name", "design_start", "construction_start")},
            where=text_equals(F.col("project_type"), self.cfg.county_type),
        )
        out = update_from(
            out,
            storm,
            "project_id",
            {"project_name": "project_name"},
            where=text_equals(F.col("project_type"), self.cfg.storm_type),
        )
        return out.select(*self.zones.columns)


def derived_columns() -> tuple[str, ...]:
    return DERIVED_NAMES
