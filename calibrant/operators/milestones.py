"""Aggregate an event log into milestones.

Each event has a ``state_change_id``, a ``state_id``, a ``user_id`` and a ``changed_at``.
"""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calibrant.operators.joins import Keys, key_list
from calibrant.operators.ordered import in_sequence


class Milestone(NamedTuple):
    """Defines which occurrence of a state marks a milestone and which user it is attributed to.

    ``actor`` is ``event`` for the user of the selected event, ``lowest`` for the minimum user id
    across the state's events, and ``None`` for no attribution.
    """

    name: str
    state: str
    occurrence: Literal["first", "last"]
    actor: Literal["event", "lowest"] | None


def event_order() -> list[Column]:
    """Return the sort keys for events: timestamp (nulls last), then numeric ``state_change_id``."""
    return [
        F.col("changed_at").isNull(),
        F.col("changed_at"),
        F.col("state_change_id").cast("long"),
    ]


def _when_state(state: str, value: Column) -> Column:
    return F.when(F.col("state_id") == state, value)


def milestone_times(milestones: Sequence[Milestone]) -> list[Column]:
    """Return ``ts_NAME`` aggregates for the time at which each milestone was reached."""
    agg_funcs = {"first": F.min, "last": F.max}
    return [
        agg_funcs[m.occurrence](_when_state(m.state, F.col("changed_at"))).alias(
            f"ts_{m.name}"
        )
        for m in milestones
    ]


def min_actor_id(state: str) -> Column:
    """Return an aggregate for a state's minimum user id. Ids are strings, so '10' sorts before '9'."""
    return F.min(_when_state(state, F.col("user_id")))


def milestone_actors(milestones: Sequence[Milestone]) -> list[Column]:
    """Return ``user_NAME`` aggregates for each milestone's actor, null if the selected event has no user."""
    agg_funcs = {"first": F.min_by, "last": F.max_by}

    def build_actor_expr(milestone: Milestone) -> Column:
        if milestone.actor == "lowest":
            return min_actor_id(milestone.state)
        return agg_funcs[milestone.occurrence](
            "user_id", _when_state(milestone.state, F.struct(*event_order()))
        )

    return [build_actor_expr(m).alias(f"user_{m.name}") for m in milestones if m.actor]


def pivot_milestones(
    events: DataFrame, key: Keys, milestones: Sequence[Milestone]
) -> DataFrame:
    """Return one row of times and actors per key. Partial aggregation reduces skew before the only shuffle."""
    return events.groupBy(*key_list(key)).agg(
        *milestone_times(milestones), *milestone_actors(milestones)
    )


def rank_occurrences(
    events: DataFrame, keys: Sequence[str] = ("order_id", "state_id")
) -> DataFrame:
    """Add ascending (``rn_asc``) and descending (``rn_desc``) row numbers to the events of each key."""
    return in_sequence(events, keys, event_order()).select(
        *events.columns,
        F.col("position").alias("rn_asc"),
        (F.col("group_size") - F.col("position") + 1).alias("rn_desc"),
    )
