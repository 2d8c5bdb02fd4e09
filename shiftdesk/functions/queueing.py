"""Erlang C staffing: the number of agents required for a given call load."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from shiftdesk.session import register_pickle_by_value

# The initial value's effect on the Erlang B recurrence decays at a Gaussian rate. Starting this many standard
# deviations below the traffic is exact to double precision and takes O(sqrt(traffic)) steps instead of O(traffic).
_WARMUP_STDDEVS = 9
# At or above this load, use binary search on the integral form, whose evaluation cost does not grow with the load.
_HEAVY_TRAFFIC_ERLANGS = 1e4
# At this many standard deviations above the traffic, the probability of waiting is below double precision.
_UPPER_BOUND_STDDEVS = 10
_QUADRATURE_POINTS = 64


def erlang_staffing(
    traffic: Column, handle_s: Column, target_level: float, target_wait_s: float
) -> Column:
    """Return a struct of the minimum `agents` needed to meet the target service level, and the `level` achieved.

    `target_level` is the fraction of calls to answer within `target_wait_s`. `traffic` is in erlangs and `handle_s`
    is the average handle time; both must be finite and positive. The search is iterative, and NumPy runs it over a
    batch of rows much faster than Spark's array functions can. Any load is supported; `agents` is null only if it
    would overflow a long.
    """
    if not 0 < target_level < 1:
        raise ValueError("The target level must lie strictly between 0 and 1.")

    @F.pandas_udf("agents bigint, level double")
    def min_agents_udf(loads: pd.Series, handle_times: pd.Series) -> pd.DataFrame:
        return _search(
            loads.to_numpy(), target_wait_s / handle_times.to_numpy(), target_level
        )

    register_pickle_by_value(__name__)
    return min_agents_udf(traffic, handle_s)


def _search(
    traffic: np.ndarray, wait_ratio: np.ndarray, target_level: float
) -> pd.DataFrame:
    """Find the minimum number of agents for each row, using linear or binary search depending on the load.

    `wait_ratio` is the target wait divided by the average handle time. Both searches return the number of agents
    in excess of `floor(traffic)`.
    """
    extra_agents = np.zeros(len(traffic))
    level = np.zeros(len(traffic))
    is_heavy = traffic >= _HEAVY_TRAFFIC_ERLANGS
    extra_agents[~is_heavy], level[~is_heavy] = _linear_search_agents(
        traffic[~is_heavy], wait_ratio[~is_heavy], target_level
    )
    extra_agents[is_heavy], level[is_heavy] = _binary_search_agents(
        traffic[is_heavy], wait_ratio[is_heavy], target_level
    )
    overflows = traffic + extra_agents >= 2.0**63
    agents = (
        np.where(overflows, 0, [traffic, extra_agents]).astype(np.int64).sum(axis=0)
    )
    return pd.DataFrame(
        {"agents": pd.arrays.IntegerArray(agents, overflows), "level": level}
    )


def _linear_search_agents(
    traffic: np.ndarray, wait_ratio: np.ndarray, target_level: float
) -> tuple[np.ndarray, np.ndarray]:
    """Add one agent at a time to each row until it meets the target service level."""
    agents = np.floor(traffic - _WARMUP_STDDEVS * (np.sqrt(traffic) + 1)).clip(min=0)
    blocking_prob = np.ones(len(traffic))
    level = np.zeros(len(traffic))
    active = np.arange(len(traffic))
    while active.size:
        agents[active] += 1
        load = traffic[active]
        active_agents = agents[active]
        erlang_b = blocking_prob[active] = (
            load
            * blocking_prob[active]
            / (active_agents + load * blocking_prob[active])
        )
        spare_capacity = (active_agents - load).clip(min=0)
        wait_prob = np.where(
            spare_capacity > 0,
            active_agents * erlang_b / (spare_capacity + load * erlang_b),
            1,
        )
        level[active] = 1 - wait_prob * np.exp(-spare_capacity * wait_ratio[active])
        active = active[level[active] < target_level]
    return agents - np.floor(traffic), level


def _binary_search_agents(
    traffic: np.ndarray, wait_ratio: np.ndarray, target_level: float
) -> tuple[np.ndarray, np.ndarray]:
    low = np.zeros(len(traffic))
    high = np.ceil(_UPPER_BOUND_STDDEVS * np.sqrt(traffic))
    while (is_active := (low < (mid := (low + high) // 2)) & (mid < high)).any():
        mid = np.where(is_active, mid, high)
        meets_target = (
            _heavy_traffic_service_level(traffic, wait_ratio, mid) >= target_level
        )
        low = np.where(meets_target, low, mid)
        high = np.where(meets_target, mid, high)
    return high, _heavy_traffic_service_level(traffic, wait_ratio, high)


def _heavy_traffic_service_level(
    traffic: np.ndarray, wait_ratio: np.ndarray, extra_agents: np.ndarray
) -> np.ndarray:
    """Compute the service level from the integral form of Erlang B.

    For n agents and A erlangs, 1/B = A * integral of (1 + t)^n / e^(A t).
    """
    nodes, weights = np.polynomial.legendre.leggauss(_QUADRATURE_POINTS)
    spare_capacity = extra_agents - traffic % 1
    upper_limit = spare_capacity + _UPPER_BOUND_STDDEVS * np.sqrt(traffic)
    t = np.outer((nodes + 1) / 2, upper_limit / traffic)
    # Taylor series of (log(1 + t) - t) / t^2, which avoids catastrophic cancellation for small t.
    log_series = np.polynomial.polynomial.polyval(-t, -1 / np.arange(2, 28))
    inverse_blocking = upper_limit * (
        weights
        / 2
        @ np.exp(spare_capacity * t + (traffic + spare_capacity) * t * t * log_series)
    )
    wait_prob = (1 + spare_capacity / traffic) / (
        1 + spare_capacity / traffic * inverse_blocking
    )
    return 1 - wait_prob * np.exp(-spare_capacity * wait_ratio)
