"""Countries whose indicator scores are most alike."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelscore.config import DEFAULT, ScoringConfig
from panelscore.sources.store import written

#: Countries in one tile, and those of them compared with another tile at a time (bounds a task's memory).
TILE, STRIP = 4096, 512
#: Distances are kept in steps of a millionth.
STEPS = 1_000_000
#: Up to so many countries every pair is compared; among more of them only those that lie near each other on two indicators.
ALL_PAIRS = 20_000
#: Countries in a row that are compared with each other and with as many on either side.
RUN = 128
FOUND = "Country_Code string, peer_code string, distance double, shared_indicators long"


def find_peer_countries(
    normalized: DataFrame, entities: DataFrame, config: ScoringConfig = DEFAULT, n: int = 10, tile: int = TILE, all_pairs: int = ALL_PAIRS
) -> DataFrame:
    """The n countries with the scores nearest to each country's own.

    A country is described by its mean baseline score on each indicator. Another one can be
    its peer if it has scores on at least half of the country's indicators; their distance is
    the root mean square difference over the indicators that both have. Ties go by code.

    The panel is first reduced to one short row per country. Up to all_pairs different rows
    are all compared, tile by tile, and no peer is missed. The work for more of them grows in
    proportion to their number: see _near_pairs, which misses about one peer in a hundred.
    Distances and shared indicators are exact either way.
    """
    scored = normalized.filter(F.col("Year").between(*config.baseline) & F.col("ESG_Category").isin(*config.pillars) & F.col("Normalized_Score").isNotNull())
    scored = scored.join(entities.filter(F.col("Entity_Type") == "Country"), "Country_Code", "left_semi")
    means = scored.groupBy("Country_Code", "Indicator_Code").agg(F.avg(F.col("Normalized_Score").cast("double")).alias("x"))
    scores = F.map_from_entries(F.array_sort(F.collect_list(F.struct("Indicator_Code", "x"))))
    profiles = written(means.groupBy("Country_Code").agg(scores.alias("scores")))
    profiles = profiles.select("Country_Code", F.map_keys("scores").alias("indicators"), F.map_values("scores").alias("scores"))
    count = profiles.count()
    if count > all_pairs:
        return _ranked(_peers_of_many(profiles, n, tile, all_pairs), n)
    return _ranked(_all_pairs(profiles, count, n, tile), n)


def _ranked(found: DataFrame, n: int) -> DataFrame:
    """The n nearest peers of each country among those found."""
    rank = F.row_number().over(Window.partitionBy("Country_Code").orderBy("distance", "peer_code"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= n).select("Country_Code", "rank", "peer_code", "distance", "shared_indicators")


def _all_pairs(profiles: DataFrame, count: int, n: int, tile: int) -> DataFrame:
    """The n nearest of every country in each tile, each pair of tiles in a task of its own."""
    tiles = max(1, -(-count // tile))
    own, every = F.pmod(F.xxhash64("Country_Code"), F.lit(tiles)), F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))
    asking = profiles.select(own.alias("tile"), every.alias("other"), F.lit(True).alias("asks"), "*")
    asked = profiles.select(every.alias("tile"), own.alias("other"), F.lit(False).alias("asks"), "*")
    return asking.unionByName(asked).groupBy("tile", "other").applyInPandas(lambda rows: _nearest(rows, n), FOUND)


def _peers_of_many(profiles: DataFrame, n: int, tile: int, all_pairs: int) -> DataFrame:
    """Peers by way of the countries' different profiles, each compared once under its first country's code.

    Countries with equal profiles have the same peers but for themselves, and only the first n + 1
    of them can be peers of others.
    """
    equal = Window.partitionBy("indicators", "scores").orderBy("Country_Code")
    countries = written(profiles.select("*", F.first("Country_Code").over(equal).alias("first"), F.row_number().over(equal).alias("place")))
    different = countries.filter("place = 1").select("Country_Code", "indicators", "scores")
    count = different.count()
    near = _all_pairs(different, count, n, tile) if count <= all_pairs else _near_pairs(different, n)
    itself = different.select("Country_Code", F.col("Country_Code").alias("peer_code"), F.lit(0.0).alias("distance"), F.size("indicators").cast("long").alias("shared_indicators"))
    near = _ranked(near.unionByName(itself), n + 1).drop("rank").withColumnRenamed("peer_code", "first")
    members = countries.filter(F.col("place") <= n + 1).select("first", F.col("Country_Code").alias("peer_code"))
    peers = _ranked(near.join(members, "first").drop("first"), n + 1).drop("rank").withColumnRenamed("Country_Code", "first")
    return countries.select("Country_Code", "first").join(peers, "first").drop("first").filter("Country_Code <> peer_code")


def _interleaved(a: Column, b: Column) -> Column:
    """The bits of two scores in turn, so that sorting by it keeps countries together that are near on both."""

    def spread(v: Column) -> Column:
        for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
            v = v.bitwiseOR(F.shiftleft(v, shift)).bitwiseAND(F.lit(mask))
        return v

    return spread(a).bitwiseOR(F.shiftleft(spread(b), 1))


def _near_pairs(profiles: DataFrame, n: int) -> DataFrame:
    """The nearest peers found among countries with similar scores on two indicators.

    Under every two of its indicators a country is sorted in among all that have both, and it is
    compared with those around it. Near peers are near on each of the indicators they share, so
    they meet under most pairs of these. A country looks for peers only under some pairs: its
    indicators are split in three ways into fewer groups than a peer must share, so that a peer
    has two of one group each time. With one or two indicators, one shared is enough.
    """
    known = profiles.select(F.explode("indicators").alias("indicator")).groupBy("indicator").count().orderBy("count", "indicator").collect()
    number = profiles.sparkSession.createDataFrame([(r["indicator"], i) for i, r in enumerate(known)], "indicator string, i int")
    each = profiles.select("Country_Code", F.inline(F.arrays_zip("indicators", "scores"))).withColumnRenamed("indicators", "indicator")
    short = each.join(F.broadcast(number), "indicator").groupBy("Country_Code").agg(F.array_sort(F.collect_list(F.struct("i", F.col("scores").alias("x")))).alias("own"))
    short = written(short.select("Country_Code", F.col("own.i").alias("indicators"), F.col("own.x").alias("scores")))

    k, a, b = F.size("indicators"), F.col("a"), F.col("b")
    pairs = short.select("*", F.posexplode("indicators").alias("a", "i")).select("*", F.posexplode("indicators").alias("b", "j")).filter(a <= b)
    groups = F.greatest(F.lit(1), F.ceil(k / 2).cast("int") - 1)
    block = F.ceil(k / groups).cast("int")
    splits = [lambda p: p % groups, lambda p: F.floor(p / block), lambda p: (p + F.floor(p / groups)) % groups]
    together = (a < b) & (splits[0](a) == splits[0](b)) | (a < b) & (splits[1](a) == splits[1](b)) | (a < b) & (splits[2](a) == splits[2](b))

    def place(at: Column, one: str, other: str) -> Column:
        """A score as a whole number, moved by another amount under each pair, so that no two scores are always parted."""
        return ((F.get("scores", at) + 1024 + F.pmod(F.xxhash64(one, other), F.lit(64))) * 256).cast("long")

    placed = pairs.select("i", "j", _interleaved(place(a, "i", "j"), place(b, "j", "i")).alias("z"), (together | (k <= 2)).alias("asks"), "Country_Code", "indicators", "scores")
    runs = placed.repartitionByRange("i", "j", "z").sortWithinPartitions("i", "j", "z", "Country_Code")
    found = runs.mapInArrow(lambda batches: _nearest_in_runs(batches, n), FOUND)
    return found.repartition("Country_Code").dropDuplicates(["Country_Code", "peer_code"])


def _nearest_in_runs(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """The n nearest of the countries sorted around each asking one, among those with the same two indicators."""
    for batch in batches:
        i, j, asks = (batch[c].to_numpy(zero_copy_only=False) for c in ("i", "j", "asks"))
        codes = batch["Country_Code"].to_numpy(zero_copy_only=False)
        ends, indicators, scores = batch["indicators"].offsets.to_numpy(), batch["indicators"].values.to_numpy(), batch["scores"].values.to_numpy()
        starts = np.flatnonzero(np.r_[True, (i[1:] != i[:-1]) | (j[1:] != j[:-1])])
        found = []
        for first, last in zip(starts, np.r_[starts[1:], len(i)], strict=True):
            for at in range(first, last, RUN):
                low, high = max(first, at - RUN), min(last, at + 2 * RUN)
                asking = at + np.flatnonzero(asks[at : min(last, at + RUN)])
                if len(asking) == 0 or high - low < 2:
                    continue
                part = slice(ends[low], ends[high])
                has = np.zeros((high - low, indicators[part].max() + 1))
                x = np.zeros_like(has)
                where = np.repeat(np.arange(high - low), np.diff(ends[low : high + 1])), indicators[part]
                has[where], x[where] = 1, scores[part]
                row, column, distance, shared = _nearest_rows(x, has, asking - low, codes[low:high], n)
                found.append((codes[low + row], codes[low + column], distance, shared))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], ["Country_Code", "peer_code", "distance", "shared_indicators"])


def _nearest_rows(x: np.ndarray, has: np.ndarray, asking: np.ndarray, codes: np.ndarray, n: int) -> tuple[np.ndarray, ...]:
    """For the asking rows of x their n nearest others: rows, their peers, distances and shared indicators.

    Matrix products give all distances nearly; a few more than n are then worked out exactly.
    """
    ours, held = x[asking], has[asking]
    shared = held @ has.T
    squares = (ours**2) @ has.T + held @ (x**2).T - 2 * ours @ x.T
    qualifies = 2 * shared >= held.sum(axis=1)[:, None]
    qualifies[np.arange(len(asking)), asking] = False
    by_code = np.argsort(np.argsort(codes))
    steps = np.rint(np.sqrt(np.maximum(squares, 0) / np.maximum(shared, 1)) * 10_000)
    order = np.where(qualifies, steps * len(codes) + by_code, np.inf)
    few = np.argpartition(order, n + 5, axis=1)[:, : n + 6] if len(codes) > n + 6 else np.broadcast_to(np.arange(len(codes)), order.shape)
    both = held[:, None, :] * has[few]
    count = both.sum(axis=2)
    exact = np.rint(np.sqrt((both * (ours[:, None, :] - x[few]) ** 2).sum(axis=2) / np.maximum(count, 1)) * STEPS)
    exact = np.where(np.take_along_axis(qualifies, few, axis=1), exact, np.inf)
    best = np.lexsort((by_code[few], exact), axis=1)[:, :n]
    row, place = np.nonzero(np.isfinite(np.take_along_axis(exact, best, axis=1)))
    chosen = best[row, place]
    return asking[row], few[row, chosen], exact[row, chosen] / STEPS, count[row, chosen].astype(np.int64)


def _matrix(rows: pd.DataFrame, indicators: pd.Index) -> np.ndarray:
    """Scores by country and indicator, NaN where there is none."""
    out = np.full((len(rows), len(indicators)), np.nan)
    at = np.repeat(np.arange(len(rows)), rows["indicators"].str.len())
    out[at, indicators.get_indexer(np.concatenate(rows["indicators"].to_numpy()))] = np.concatenate(rows["scores"].to_numpy())
    return out


def _nearest(rows: pd.DataFrame, n: int) -> pd.DataFrame:
    """The n nearest asked countries of every asking one, in strips of asking countries."""
    asking, asked = rows[rows["asks"]], rows[~rows["asks"]].sort_values("Country_Code")
    if asking.empty or asked.empty:
        return pd.DataFrame(columns=["Country_Code", "peer_code", "distance", "shared_indicators"])
    indicators = pd.Index(np.unique(np.concatenate(rows["indicators"].to_numpy())))
    theirs, codes = _matrix(asked, indicators), asked["Country_Code"].to_numpy()
    found = []
    for start in range(0, len(asking), STRIP):
        strip = asking.iloc[start : start + STRIP]
        ours, names = _matrix(strip, indicators), strip["Country_Code"].to_numpy()
        squares, shared = np.zeros((len(ours), len(theirs))), np.zeros((len(ours), len(theirs)), dtype=np.int64)
        for a, b in zip(ours.T, theirs.T, strict=True):
            both = np.ix_(np.flatnonzero(~np.isnan(a)), np.flatnonzero(~np.isnan(b)))
            squares[both] += (a[both[0]] - b[both[1]]) ** 2
            shared[both] += 1
        qualifies = (2 * shared >= np.sum(~np.isnan(ours), axis=1)[:, None]) & (names[:, None] != codes[None, :])
        # One whole number orders by distance, then by the position of the code.
        steps = np.rint(np.sqrt(squares / np.maximum(shared, 1)) * STEPS).astype(np.int64)
        order = np.where(qualifies, steps * len(codes) + np.arange(len(codes)), np.iinfo(np.int64).max)
        if len(codes) > n:
            order = np.partition(order, n - 1, axis=1)[:, :n]
        row, column = np.nonzero(order != np.iinfo(np.int64).max)
        distance, peer = np.divmod(order[row, column], len(codes))
        found.append(pd.DataFrame({"Country_Code": names[row], "peer_code": codes[peer], "distance": distance / STEPS, "shared_indicators": shared[row, peer]}))
    return pd.concat(found)
