"""Fellegi-Sunter probabilistic record linkage for deaths that have no case ID.

Records with the same profile (province, date, health region, age band and sex) are indistinguishable,
so they are matched as groups: *death groups* (the ``crowd`` column) with *cells* of unlinked cases.
They are scored in blocks of bounded size. A province that spans several blocks iteratively matches
its mutually best pairs until the remainder fits in one block, which gives the same links as a single
greedy match. IDs are joined back once, at the end.

Within a block, the number of cells scored per death group is bounded by the date range and age bands,
regardless of the number of regions. This pruning never drops a better match: see :class:`_GroupIndex`.
"""

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casetide.functions import (
    AGE_BANDS,
    UNKNOWN_BAND,
    age_band,
    days_between,
    known_sex,
    null_if_token,
)
from casetide.operators.groups import (
    latest_per_key,
    look_up,
    get_shuffle_partitions,
    spread,
    top_n_per_key,
)
from casetide.operators.ordered import OrderedWindow, apply_ordered
from casetide.plans.inputs import Inputs
from casetide.presets import NOT_REPORTED
from casetide.workspace import run_concurrently, materialise

MATCH_FIELDS = ("region", "band", "sex")

_PROFILE_SCHEMA = (
    "STRUCT<province: STRING, date: DATE, region: STRING, band: STRING, sex: STRING>"
)
_PAIR_DTYPE = np.dtype(
    [("crowd", "i8"), ("cell", "i8"), ("weight", "f8"), ("count", "i8")]
)
_PAIR_SCHEMA = f"crowd {_PROFILE_SCHEMA}, cell {_PROFILE_SCHEMA}, weight DOUBLE, count BIGINT, waiting BIGINT"
# A block holds up to about this many death groups, its square in pairs, and _CELLS_PER_SIDE times as many cells.
# Cost scales with rows rather than pairs, so the size is limited by the memory those rows need.
_BLOCK_SIDE = 2**19
_CELLS_PER_SIDE = 4
# Small provinces are scored together, in bundles of about this many cells.
_BUNDLE_CELLS = 100_000


@dataclass(frozen=True)
class LinkModel:
    """Parameters estimated from linked deaths. Size depends on the age bands and date range, not the row count."""

    pairs_with_delay: dict[int, int]
    fatality: dict[str, float]
    agreement: dict[str, float]

    def delay_chances(self, max_delay: int) -> np.ndarray:
        """Return the relative likelihood of each case-to-death delay from 0 to ``max_delay`` days; never 0."""
        likelihoods = 0.5 / (1 + np.arange(max_delay + 1))
        for days, pair_count in self.pairs_with_delay.items():
            if days <= max_delay:
                likelihoods[days] += pair_count
        return likelihoods


def match_unlinked_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each death without a case ID to its most likely case, one-to-one.

    Candidates are all unlinked cases in the same province dated on or before the death.
    Pairs are linked greedily, in descending order of likelihood.
    ``probability`` is the probability of the chosen case among the death's ``candidates``, and ``days``
    is the delay between the two. A death with no province, valid date or available candidate stays unmatched.
    """
    inputs = Inputs(spark, data_dir)
    reports = inputs.table("death_reports")
    links = reports.groupBy("death_id").agg(F.max("case_id").alias("case_id"))
    linked_case_ids = reports.select("case_id", F.lit(True).alias("cited")).distinct()
    cases, deaths = run_concurrently(
        spark,
        lambda: materialise(
            _get_latest_profiles(inputs.cleaned("case_reports"), "case_id").join(
                linked_case_ids, "case_id", "left"
            )
        ),
        lambda: materialise(
            _get_latest_profiles(inputs.cleaned("death_reports"), "death_id").join(
                links, "death_id"
            )
        ),
    )
    is_unlinked = F.col("case_id").isNull()
    matches = assign_deaths_to_cases(
        deaths.filter(is_unlinked), cases, fit_link_model(deaths, cases)
    )
    return (
        links.filter(is_unlinked).select("death_id").join(matches, "death_id", "left")
    )


def fit_link_model(deaths: DataFrame, cases: DataFrame) -> LinkModel:
    """Estimate the delay distribution, fatality rate per age band and field agreement rates from linked pairs."""
    band = F.coalesce("profile.band", F.lit(UNKNOWN_BAND)).alias("case_band")
    agreements = [
        (F.col(f"death.{field}") == F.col(f"profile.{field}")).alias(field)
        for field in MATCH_FIELDS
    ]
    pairs = (
        look_up(
            deaths.withColumnRenamed("profile", "death"),
            cases.filter("cited"),
            ["case_id"],
            "inner",
        )
        .select(
            F.datediff("death.date", "profile.date").alias("days"), band, *agreements
        )
        .filter(F.col("days") >= 0)
    )
    value_counts = (
        pairs.groupingSets([[column] for column in pairs.columns], *pairs.columns)
        .count()
        .collect()
    )
    case_counts_by_band = dict(cases.groupBy(band).count().collect())

    def count_pairs(column: str, value: object) -> int:
        return sum(row["count"] for row in value_counts if row[column] == value)

    # Additive smoothing: the pseudocounts act as priors where there are no observations.
    return LinkModel(
        pairs_with_delay={
            row["days"]: row["count"] for row in value_counts if row["days"] is not None
        },
        fatality={
            label: (count_pairs("case_band", label) + 0.5)
            / (case_counts_by_band.get(label, 0) + 10)
            for label in (*AGE_BANDS, UNKNOWN_BAND)
        },
        agreement={
            field: (count_pairs(field, True) + 9)
            / (count_pairs(field, True) + count_pairs(field, False) + 10)
            for field in MATCH_FIELDS
        },
    )


def assign_deaths_to_cases(
    unlinked_deaths: DataFrame, cases: DataFrame, model: LinkModel
) -> DataFrame:
    """Match death groups to cells within each province, then pair the records of each match in ID order."""
    is_unlinked = F.col("cited").isNull()
    cells = materialise(
        cases.groupBy("profile").agg(
            F.count("*").alias("cases"), F.count_if(is_unlinked).alias("count")
        )
    )
    death_groups = materialise(
        _with_chance_agreement(unlinked_deaths.groupBy("profile").count(), cells)
    )
    cells = cells.filter(F.col("count") > 0).select(
        "profile.province", "profile", "count"
    )
    scored = materialise(
        reduce(DataFrame.unionByName, _score_and_match(death_groups, cells, model))
    )
    matches = scored.filter(F.col("cell").isNotNull())
    totals = (
        scored.filter(F.col("cell").isNull())
        .groupBy("crowd")
        .agg(F.sum("weight").alias("total"), F.sum("count").alias("candidates"))
    )
    matched_cells = matches.select(F.col("cell").alias("profile")).hint("shuffle_hash")
    available_cases = materialise(
        cases.filter(is_unlinked).join(matched_cells, "profile", "semi")
    )
    assignments = (
        matches.groupBy("crowd", "cell", "weight")
        .agg(F.sum("count").alias("count"))
        .withColumns(
            {
                "turn": _sum_preceding_counts("crowd", "cell"),
                "seat": _sum_preceding_counts("cell", "crowd"),
            }
        )
        .join(totals, "crowd")
        .withColumn("probability", F.col("weight") / F.col("total"))
        .withColumn("step", F.explode(F.sequence(F.lit(1), "count")))
        .withColumns({name: F.col(name) + F.col("step") for name in ("turn", "seat")})
    )
    return (
        assignments.join(
            _rank_within_profile(unlinked_deaths, "death_id").toDF(
                "crowd", "death_id", "turn"
            ),
            ["crowd", "turn"],
        )
        .join(
            _rank_within_profile(available_cases, "case_id").toDF(
                "cell", "case_id", "seat"
            ),
            ["cell", "seat"],
        )
        .withColumn("days", days_between("cell.date", "crowd.date"))
        .select("death_id", "case_id", "days", "probability", "candidates")
    )


def _get_latest_profiles(reports: DataFrame, id_col: str) -> DataFrame:
    """Return the ``profile`` from each person's latest valid report, with null for an unknown region, band or sex."""
    profile = F.struct(
        "province",
        "date",
        null_if_token("health_region", ["", NOT_REPORTED]).alias("region"),
        F.nullif(age_band("age"), F.lit(UNKNOWN_BAND)).alias("band"),
        known_sex("sex").alias("sex"),
    )
    profiles = reports.select(id_col, "received_at", profile.alias("profile"))
    return latest_per_key(profiles, [id_col], ["received_at"]).drop("received_at")


def _rank_within_profile(df: DataFrame, id_col: str) -> DataFrame:
    """Return each record's profile, ID and 1-based rank by ID within that profile."""

    def with_rank(ordered_df: DataFrame, window: OrderedWindow) -> DataFrame:
        return window.with_position(ordered_df, "place")

    return apply_ordered(df.select("profile", id_col), ["profile"], [id_col], with_rank)


def _with_chance_agreement(death_groups: DataFrame, cells: DataFrame) -> DataFrame:
    """Add ``province`` and each field's u-probability: the share of the province's cases that agree with the group."""
    cells = cells.select("profile.*", "cases")
    death_groups = death_groups.select("*", "profile.*")
    death_groups = look_up(
        death_groups,
        cells.groupBy("province").agg(F.sum("cases").alias("cases")),
        ["province"],
    )
    for field in MATCH_FIELDS:
        value_counts = cells.groupBy("province", field).agg(
            F.sum("cases").alias("agreeing")
        )
        share = (F.coalesce("agreeing", F.lit(0)) + 1) / (F.col("cases") + 1)
        death_groups = (
            look_up(death_groups, value_counts, ["province", field])
            .withColumn(f"{field}_by_chance", share)
            .drop("agreeing")
        )
    return death_groups.drop("cases", "date", *MATCH_FIELDS)


def _plan_block_grids(death_groups: DataFrame, cells: DataFrame) -> DataFrame:
    """Compute the bundle and the block count per side for each province that has both death groups and cells."""
    sizes = death_groups.groupBy("province").agg(F.count("*").alias("crowds"))
    sizes = sizes.join(
        cells.groupBy("province").agg(F.count("*").alias("cells")), "province"
    )
    scale_factor = F.least(
        F.greatest(_BLOCK_SIDE / F.col("crowds"), F.lit(1)), F.lit(_CELLS_PER_SIDE)
    )
    num_bundles = max(
        4 * get_shuffle_partitions(cells.sparkSession), cells.count() // _BUNDLE_CELLS
    )
    province_hash = F.xxhash64("province")
    return materialise(
        sizes.select(
            "province",
            F.when(F.col("cells") > _BUNDLE_CELLS, province_hash)
            .otherwise(F.pmod(province_hash, F.lit(num_bundles)))
            .alias("bundle"),
            F.ceil(F.col("crowds") / _BLOCK_SIDE).alias("crowd_blocks"),
            F.ceil(F.col("cells") / (_BLOCK_SIDE * scale_factor)).alias("cell_blocks"),
        )
    )


def _map_block_pairs(
    death_groups: DataFrame,
    cells: DataFrame,
    grids: DataFrame,
    model: LinkModel,
    pair_fn: Callable,
) -> DataFrame:
    """Apply ``pair_fn`` to every combination of death group block and cell block in each province of ``grids``."""

    def partition_by_block(groups: DataFrame, side: str, other_side: str) -> DataFrame:
        replicated = look_up(groups, grids, ["province"], "inner").select(
            *(
                F.col(name).alias(name)
                for name in (*groups.columns, "bundle")
                if name != "province"
            ),
            (F.pmod(F.xxhash64("profile"), F.col(f"{side}_blocks")) + 1).alias(
                f"{side}_block"
            ),
            F.explode(F.sequence(F.lit(1), f"{other_side}_blocks")).alias(
                f"{other_side}_block"
            ),
        )
        return spread(replicated, *block_keys)

    def score_block(death_groups: pa.Table, cells: pa.Table) -> pa.Table:
        pairs = np.array([], _PAIR_DTYPE)
        if death_groups.num_rows and cells.num_rows:
            death_groups = _sort_by_profile(death_groups)
            cells = _sort_by_profile(cells)
            pairs = np.fromiter(
                pair_fn(_MatchBlock(death_groups, cells, model)), _PAIR_DTYPE
            )
        columns = {name: pairs[name].copy() for name in _PAIR_DTYPE.names}
        death_groups = death_groups.take(columns["crowd"])
        cells = cells.take(pa.array(columns["cell"], mask=columns["cell"] < 0))
        return pa.table(
            columns
            | {
                "crowd": death_groups["profile"],
                "cell": cells["profile"],
                "waiting": death_groups["count"],
            }
        )

    block_keys = ["bundle", "crowd_block", "cell_block"]
    left = partition_by_block(death_groups, "crowd", "cell")
    right = partition_by_block(cells, "cell", "crowd")
    return (
        left.groupBy(block_keys)
        .cogroup(right.groupBy(block_keys))
        .applyInArrow(score_block, _PAIR_SCHEMA)
    )


def _score_and_match(
    death_groups: DataFrame, cells: DataFrame, model: LinkModel
) -> Iterator[DataFrame]:
    """Yield candidate totals and matches in batches. Every iteration matches each province's best remaining pair."""
    grids = _plan_block_grids(death_groups, cells)
    is_single_block = F.col("crowd_blocks") * F.col("cell_blocks") == 1
    yield _map_block_pairs(
        death_groups,
        cells,
        grids.filter(is_single_block),
        model,
        lambda block: chain(_sum_candidate_weights(block), _match_greedily(block)),
    )
    if not grids.filter(~is_single_block).isEmpty():
        yield _map_block_pairs(
            death_groups,
            cells,
            grids.filter(~is_single_block),
            model,
            _sum_candidate_weights,
        )
    while not grids.filter(~is_single_block).isEmpty():
        top_candidates = materialise(
            _map_block_pairs(
                death_groups,
                cells,
                grids.filter(~is_single_block),
                model,
                _select_top_candidates,
            )
        )
        matches = materialise(_match_mutual_best(top_candidates))
        yield matches
        death_groups, cells = run_concurrently(
            matches.sparkSession,
            partial(_get_unmatched_groups, death_groups, matches, "crowd"),
            partial(_get_unmatched_groups, cells, matches, "cell"),
        )
        grids = _plan_block_grids(death_groups, cells)
        yield _map_block_pairs(
            death_groups, cells, grids.filter(is_single_block), model, _match_greedily
        )


def _match_mutual_best(top_candidates: DataFrame) -> DataFrame:
    """Match each cell to its best death group, taking only deaths beyond the capacity of that group's better cells."""
    proposals = (
        top_candidates.filter(F.col("count") > 0)
        .withColumn(
            "count",
            F.least("count", F.col("waiting") - _sum_preceding_counts("crowd", "cell")),
        )
        .filter(F.col("count") > 0)
    )
    best_per_cell = top_n_per_key(
        top_candidates, ["cell"], _order_by_weight_desc("crowd"), 1, "rank"
    )
    return proposals.join(best_per_cell, ["crowd", "cell"], "semi")


def _get_unmatched_groups(groups: DataFrame, booked: DataFrame, side: str) -> DataFrame:
    """Subtract the matches in ``booked`` and return the non-empty groups, dropping provinces that had no match."""
    matched_counts = booked.groupBy(F.col(side).alias("profile")).agg(
        F.sum("count").alias("taken")
    )
    return materialise(
        look_up(
            groups, booked.select("crowd.province").distinct(), ["province"], "semi"
        )
        .join(matched_counts, "profile", "left")
        .withColumn("count", F.col("count") - F.coalesce("taken", F.lit(0)))
        .filter(F.col("count") > 0)
        .drop("taken")
    )


def _order_by_weight_desc(side: str) -> list[Column]:
    """Return sort expressions for descending weight, with the same tie-breaking as ``_sort_by_profile``."""
    return [
        F.desc("weight"),
        *(F.asc_nulls_last(f"{side}.{name}") for name in ("date", *MATCH_FIELDS)),
    ]


def _sum_preceding_counts(side: str, other_side: str) -> Column:
    """Sum ``count`` over the higher-ranked pairs of the same death group or cell."""
    window = Window.partitionBy(side).orderBy(*_order_by_weight_desc(other_side))
    return F.sum("count").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("count")


def _sort_by_profile(groups: pa.Table) -> pa.Table:
    """Add the profile fields as columns and sort by them, so that tie-breaking by row index is deterministic."""
    profiles = groups["profile"].combine_chunks()
    for field in profiles.type:
        groups = groups.append_column(field.name, profiles.field(field.name))
    return groups.sort_by([(field.name, "ascending") for field in profiles.type])


class _GroupIndex:
    """Index over a block's death groups or cells, by row number, that prunes the candidates to score.

    Groups of the same *kind* differ only in region. Against a group from any other region they all have
    the same weight and the first wins the tie, so each kind is a linked list and only its head is scored.
    The sentinel -1 means unknown in ``codes`` and no entry in the linked lists.
    """

    def __init__(self, codes: dict[str, np.ndarray], count: np.ndarray):
        self.codes, self.count = codes, count.copy()
        location_keys = self._place(codes["province"], codes["region"])
        self._by_place = np.argsort(location_keys, kind="stable")
        self._places = location_keys[self._by_place]

        rows_with_region = np.flatnonzero(codes["region"] >= 0)
        sort_keys = [codes[name] for name in ("sex", "band", "day", "province")]
        sorted_rows = rows_with_region[
            np.lexsort([key[rows_with_region] for key in sort_keys])
        ]
        is_head = np.any(
            [np.diff(key[sorted_rows], prepend=-1) != 0 for key in sort_keys], axis=0
        )
        non_head_positions = np.flatnonzero(~is_head)
        self._kind, self._next, self._previous = np.full((3, len(count)), -1)
        self._kind[sorted_rows] = is_head.cumsum() - 1
        self._next[sorted_rows[non_head_positions - 1]] = sorted_rows[
            non_head_positions
        ]
        self._previous[sorted_rows[non_head_positions]] = sorted_rows[
            non_head_positions - 1
        ]
        self._front = sorted_rows[is_head]
        self._province_of_kind = codes["province"][self._front]
        self._count_of_kind = np.bincount(
            self._kind[sorted_rows], count[sorted_rows]
        ).astype("i8")

    def place_of(self, row: int) -> tuple[int, int]:
        return self.codes["province"][row], self.codes["region"][row]

    def contenders(self, province: int, region: int, depth: int = 1) -> np.ndarray:
        """Return non-empty candidates that include the top ``depth`` matches for any group in this location."""
        layers = [self._outside(region, self._front[self._kinds_of(province)])]
        while len(layers) < depth and len(layers[-1]):
            layers.append(self._outside(region, self._next[layers[-1]]))
        return np.concatenate([self._near(province, region), *layers])

    def stand_ins(self, province: int, region: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates and how many of the province's records each represents. Only valid before matching."""
        kinds = self._kinds_of(province)
        local_rows = self._near(province, region)
        other_region_rows = self._outside(region, self._front[kinds])
        same_region_rows = local_rows[self._kind[local_rows] >= 0]
        other_region_counts = self._count_of_kind[kinds].copy()
        other_region_counts[self._kind[same_region_rows] - kinds.start] -= self.count[
            same_region_rows
        ]
        return np.concatenate([local_rows, other_region_rows]), np.concatenate(
            [
                self.count[local_rows],
                other_region_counts[self._kind[other_region_rows] - kinds.start],
            ]
        )

    def take(self, row: int, num_matched: int) -> None:
        """Subtract matched records from a group, and remove it from its linked list once it is empty."""
        self.count[row] -= num_matched
        if self.count[row] or self._kind[row] < 0:
            return
        prev_row = self._previous[row]
        next_row = self._next[row]
        if prev_row < 0:
            self._front[self._kind[row]] = next_row
        else:
            self._next[prev_row] = next_row
        if next_row >= 0:
            self._previous[next_row] = prev_row

    @staticmethod
    def _place(
        province: np.ndarray | int, region: np.ndarray | int
    ) -> np.ndarray | int:
        return (province << 32) + region

    def _kinds_of(self, province: int) -> slice:
        return slice(*self._province_of_kind.searchsorted([province, province + 1]))

    def _near(self, province: int, region: int) -> np.ndarray:
        """Return the province's non-empty groups whose region is ``region`` or unknown."""
        location_keys = sorted(
            {self._place(province, -1), self._place(province, region)}
        )
        rows = np.concatenate(
            [
                self._by_place[slice(*self._places.searchsorted([key, key + 1]))]
                for key in location_keys
            ]
        )
        return rows[self.count[rows] > 0]

    def _outside(self, region: int, rows: np.ndarray) -> np.ndarray:
        """Return the first group outside ``region`` at or after each row in its linked list."""
        rows = rows[rows >= 0]
        rows = np.where(self.codes["region"][rows] == region, self._next[rows], rows)
        return rows[rows >= 0]


class _MatchBlock:
    """A block's indexed death groups and cells, with the parameters needed to compute their match weights."""

    def __init__(self, death_groups: pa.Table, cells: pa.Table, model: LinkModel):
        def concat_column(name: str) -> pa.Array:
            return pa.concat_arrays([*death_groups[name].chunks, *cells[name].chunks])

        encoded = {
            name: concat_column(name).dictionary_encode().indices.fill_null(-1)
            for name in ("province", *MATCH_FIELDS)
        }
        encoded["day"] = concat_column("date").cast(pa.int32())
        codes = {
            name: values.to_numpy().astype("i8") for name, values in encoded.items()
        }
        split = death_groups.num_rows
        self.crowds = _GroupIndex(
            {name: values[:split] for name, values in codes.items()},
            death_groups["count"].to_numpy(),
        )
        self.cells = _GroupIndex(
            {name: values[split:] for name, values in codes.items()},
            cells["count"].to_numpy(),
        )

        bands = (
            cells["band"].combine_chunks().fill_null(UNKNOWN_BAND).dictionary_encode()
        )
        fatality = np.array(
            [model.fatality[band] for band in bands.dictionary.to_pylist()]
        )
        self._fatality = fatality[bands.indices.to_numpy()]
        # Negative delays are clamped to index -1, which holds a weight of 0.
        self._delays = np.append(model.delay_chances(np.ptp(codes["day"])), 0)
        self._agreeing = {
            field: model.agreement[field]
            / death_groups[f"{field}_by_chance"].to_numpy()
            for field in MATCH_FIELDS
        }
        self._differing = {field: 1 - model.agreement[field] for field in MATCH_FIELDS}

    def weights(
        self, death_groups: np.ndarray | int, cells: np.ndarray | int
    ) -> np.ndarray:
        """Compute match weights for one death group against several cells, or several death groups against one cell."""
        death_codes = self.crowds.codes
        case_codes = self.cells.codes
        weights = (
            self._delays[
                np.maximum(
                    death_codes["day"][death_groups] - case_codes["day"][cells], -1
                )
            ]
            * self._fatality[cells]
        )
        for field in MATCH_FIELDS:
            death_code = death_codes[field][death_groups]
            case_code = case_codes[field][cells]
            field_weights = np.where(
                death_code == case_code,
                self._agreeing[field][death_groups],
                self._differing[field],
            )
            weights *= np.where(np.minimum(death_code, case_code) < 0, 1, field_weights)
        return weights


def _find_best_candidate(
    rows: np.ndarray, weights: np.ndarray
) -> tuple[float, int] | None:
    """Return the maximum weight and the lowest row index that has it, or None if all weights are 0."""
    max_weight = weights.max(initial=0)
    return (max_weight, rows[weights == max_weight].min()) if max_weight else None


def _sum_candidate_weights(block: _MatchBlock) -> Iterator[tuple]:
    """Yield each death group's total candidate weight and candidate count, with -1 (null) as the cell."""
    for death_group in range(len(block.crowds.count)):
        cells, case_counts = block.cells.stand_ins(*block.crowds.place_of(death_group))
        weights = block.weights(death_group, cells)
        yield death_group, -1, (weights * case_counts).sum(), case_counts[
            weights > 0
        ].sum()


def _select_top_candidates(block: _MatchBlock) -> Iterator[tuple]:
    """Yield enough top cells to cover each death group, with their capacity, then each cell's best group, with count 0."""
    for death_group, num_deaths in enumerate(block.crowds.count):
        cells = block.cells.contenders(
            *block.crowds.place_of(death_group), depth=num_deaths
        )
        weights = block.weights(death_group, cells)
        capacities = block.cells.count[cells]
        order = np.lexsort((cells, -weights))[: np.count_nonzero(weights)]
        for index in order[
            : np.searchsorted(capacities[order].cumsum(), num_deaths) + 1
        ]:
            yield death_group, cells[index], weights[index], capacities[index]
    for cell in range(len(block.cells.count)):
        death_groups = block.crowds.contenders(*block.cells.place_of(cell))
        if best := _find_best_candidate(
            death_groups, block.weights(death_groups, cell)
        ):
            weight, death_group = best
            yield death_group, cell, weight, 0


def _match_greedily(block: _MatchBlock) -> Iterator[tuple]:
    """Match greedily from a priority queue of each death group's best cell, requeuing a group if its cell runs out."""
    unmatched_counts = block.crowds.count.tolist()
    queue = []

    def enqueue(death_group: int) -> None:
        cells = block.cells.contenders(*block.crowds.place_of(death_group))
        if best := _find_best_candidate(cells, block.weights(death_group, cells)):
            weight, cell = best
            heapq.heappush(queue, (-weight, death_group, cell))

    for death_group in range(len(unmatched_counts)):
        enqueue(death_group)
    while queue:
        neg_weight, death_group, cell = heapq.heappop(queue)
        if count := min(unmatched_counts[death_group], block.cells.count[cell]):
            yield death_group, cell, -neg_weight, count
            unmatched_counts[death_group] -= count
            block.cells.take(cell, count)
        if unmatched_counts[death_group]:
            enqueue(death_group)
