"""Indicators of bars as they arrive, from state that Spark keeps for each ticker.

The state of a ticker is its last month of hourly bars, about 750 rows, with the newest fetch of each. A batch merges
its bars into the state and computes the indicators again for the bars that changed and for those of the next 24 hours,
as a late or revised bar also moves them. Each result carries a revision, so that readers take the latest one of a bar. Bars that are
older than the state are left to batch re-scoring.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from barwatch.functions.exprs import MICROS_PER_DAY
from barwatch.operators.features import H24, MIN_OBSERVATIONS
from barwatch.plans.store import TIE_BREAK

KEEP_DAYS = 31
BLOCK = 1024  # bars whose windows are held in memory at once
NO_FETCH = np.iinfo(np.int64).min
INDICATORS = ["gap", "move", "hl_ratio", "volatility_24h", "volume_z_24h", "pv_corr_24h"]
RESULT = f"ticker string, at long, {', '.join(f'{c} double' for c in INDICATORS)}, arrived_late boolean, revision long"
# One bar of the state: its start and fetch time in microseconds, whether it came on the stream and behind others.
BAR = np.dtype([("at", "i8"), ("fetched", "i8"), *[(c, "f8") for c in TIE_BREAK], ("live", "?"), ("late", "?")])


def _relative(new: np.ndarray, base: np.ndarray) -> np.ndarray:
    return (new - base) / np.where(base == 0, np.nan, base)


def _spread(values: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The mean of the values ``inside`` each row, how far each is from it, and their sample deviation.

    The deviation is exactly 0 for equal values, and NaN for too few.
    """
    count = inside.sum(axis=1)
    mean = np.where(inside, values, 0).sum(axis=1) / count
    apart = np.where(inside, values - mean[:, None], 0)
    equal = np.where(inside, values, np.inf).min(axis=1) == np.where(inside, values, -np.inf).max(axis=1)
    deviation = np.where(equal, 0, np.sqrt((apart**2).sum(axis=1) / (count - 1)))
    return mean, apart, np.where(count >= MIN_OBSERVATIONS, deviation, np.nan)


def _rolling(bars: np.ndarray, returns: np.ndarray, rows: np.ndarray, start_prior: np.ndarray) -> np.ndarray:
    """Volatility, volume score and price-volume correlation of the bars at ``rows``, each window a row of a matrix."""
    start_with = np.searchsorted(bars["at"], bars["at"][rows] - H24, side="right")  # the last 24 hours with the bar itself
    places = rows[:, None] + np.arange(-(rows - start_prior).max(), 1)
    with_bar, prior = places >= start_with[:, None], (places >= start_prior[:, None]) & (places < rows[:, None])
    changes, closes, volumes = (column[np.maximum(places, 0)] for column in (returns, bars["close"], bars["volume"]))
    volatility = _spread(changes, with_bar & ~np.isnan(changes))[2]
    usual, _, deviation = _spread(volumes, prior & ~np.isnan(volumes))
    both = with_bar & ~np.isnan(closes) & ~np.isnan(volumes)
    (_, price, price_deviation), (_, volume, volume_deviation) = _spread(closes, both), _spread(volumes, both)
    product = price_deviation * volume_deviation
    together = (price * volume).sum(axis=1) / (both.sum(axis=1) - 1)
    score = (bars["volume"][rows] - usual) / np.where(deviation == 0, np.nan, deviation)
    return np.stack([volatility, score, together / np.where(product == 0, np.nan, product)])


def indicators(bars: np.ndarray, rows: np.ndarray) -> dict[str, np.ndarray]:
    """The indicators that the anomaly rules read, for the bars of one ticker at the positions ``rows``.

    They are those of ``feature_table``; NaN stands for null.
    """
    before = np.concatenate([[np.nan], bars["close"][:-1]])
    start_prior = np.searchsorted(bars["at"], bars["at"][rows] - H24, side="left")  # the 24 hours before the bar
    with np.errstate(all="ignore"):
        returns = _relative(bars["close"], before)
        found = {
            "gap": _relative(bars["open"], before)[rows],
            "move": _relative(bars["close"], bars["open"])[rows],
            "hl_ratio": _relative(bars["high"], bars["low"])[rows],
        }
        blocks = [slice(i, i + BLOCK) for i in range(0, len(rows), BLOCK)]
        rolling = np.concatenate([_rolling(bars, returns, rows[b], start_prior[b]) for b in blocks], axis=1)
    return found | dict(zip(INDICATORS[3:], rolling, strict=True))


def affected(bars: np.ndarray, changed: np.ndarray) -> np.ndarray:
    """Positions of the bars that changed or have a changed one in the 24 hours before them, or just before these."""
    start = np.searchsorted(bars["at"], bars["at"] - H24, side="left")
    so_far = np.concatenate([[0], np.cumsum(changed)])
    return np.nonzero(so_far[1:] > so_far[np.maximum(start - 1, 0)])[0]


def merged(kept: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One bar per time, the newest fetch winning and ties by payload, and which of them are new or changed."""
    both = np.concatenate([kept, new])
    rank = [np.nan_to_num(both[c], nan=-np.inf, posinf=np.inf, neginf=-np.inf) for c in reversed(TIE_BREAK)]
    order = np.lexsort([np.arange(len(both)) < len(kept), *rank, both["fetched"], both["at"]])
    both, is_new = both[order], order >= len(kept)
    last = np.append(both["at"][1:] != both["at"][:-1], True)
    winners = both[last]
    group = np.cumsum(np.append(True, last[:-1])) - 1
    winners["live"] = np.bincount(group, both["live"]) > 0
    stored = np.full(len(winners), -1)
    stored[group[~is_new]] = np.nonzero(~is_new)[0]
    same = stored >= 0
    for c in TIE_BREAK:
        same &= (both[c][stored] == winners[c]) | (np.isnan(both[c][stored]) & np.isnan(winners[c]))
    winners["late"] = np.where(stored >= 0, both["late"][stored], False)
    was_live = np.where(stored >= 0, both["live"][stored], False)
    return winners, ~same | (winners["live"] & ~was_live)


def _score(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    stored, newest, revision = state.get if state.exists else (b"", NO_FETCH, 0)
    rows = pd.concat(list(frames))
    new = np.empty(len(rows), BAR)
    for name in BAR.names:
        new[name] = rows[name].to_numpy() if name != "late" else False
    oldest = newest - KEEP_DAYS * MICROS_PER_DAY if stored else NO_FETCH
    bars, changed = merged(np.frombuffer(stored, BAR), new[new["at"] >= oldest])
    bars["late"] |= changed & (bars["at"] < newest)
    if changed.any():
        revision += 1
        complete = bars["at"] >= oldest + H24 if len(stored) and bars["at"][0] < oldest else np.full(len(bars), True)
        rows = affected(bars, changed)
        rows = rows[(bars["live"] & complete)[rows]]
        if len(rows):
            yield pd.DataFrame({"ticker": key[0], "at": bars["at"][rows], **indicators(bars, rows), "arrived_late": bars["late"][rows], "revision": revision})
    if len(bars):
        newest = max(newest, int(bars["at"][-1]))
        cut = np.searchsorted(bars["at"], newest - KEEP_DAYS * MICROS_PER_DAY)
        state.update((bars[max(cut - 1, 0) :].tobytes(), newest, revision))  # one bar more, for its close


def live_indicators(bars: DataFrame) -> DataFrame:
    """A stream of indicators from a stream of bars with ``fetch_time`` and ``live``.

    Bars that aren't ``live`` give context only, until the stream delivers them as well. ``arrived_late`` marks bars
    that came or changed after a later bar of their ticker had been scored.
    """
    rows = bars.select(
        "ticker",
        F.unix_micros("time_stamp").alias("at"),
        F.coalesce(F.unix_micros("fetch_time"), F.lit(NO_FETCH)).alias("fetched"),
        *[F.col(c).cast("double").alias(c) for c in TIE_BREAK],
        "live",
    )
    return rows.groupBy("ticker").applyInPandasWithState(
        _score, RESULT, "bars binary, newest long, revision long", "append", GroupStateTimeout.NoTimeout
    )


def latest_indicators(stored: DataFrame) -> DataFrame:
    """The current indicators of each bar from all that the stream has written, with null for missing ones."""
    columns = [c for c in stored.columns if c not in ("ticker", "at")]
    latest = stored.groupBy("ticker", "at").agg(F.max_by(F.struct(*columns), "revision").alias("latest"))
    numbers = [F.when(~F.isnan(f"latest.{c}"), F.col(f"latest.{c}")).alias(c) for c in INDICATORS]
    return latest.select("ticker", F.timestamp_micros("at").alias("time_stamp"), *numbers, "latest.arrived_late")
