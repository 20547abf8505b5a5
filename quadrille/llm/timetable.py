"""Compute one period of an earliest-deadline-first (EDF) schedule for any number of sources.

Sources with equal shares have the same release times and deadlines, so they share one queue and are
served round-robin. The queue with the earliest deadline runs until it completes a round or another
queue is released. A period therefore has at most two runs per round of each distinct share,
regardless of how many sources the queues hold.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    broadcast,
    call_function,
    col,
    collect_list,
    count,
    expr,
    inline,
    least,
    lit,
    sequence,
    struct,
    transform,
    when,
)

from quadrille.llm.corpus import stored

# Maximum sum of the distinct shares. The schedule has at most four times this many rows.
MAX_TURNS = 50_000

_RUNS_TYPE = "array<struct<queue: bigint, first: bigint, last: bigint, tick: bigint>>"


@dataclass(frozen=True)
class Timetable:
    """A schedule of ``runs``, each serving tickets ``first`` to ``last`` of a ``queue`` from ``tick`` on.

    A ticket is a sequence number within a queue. Tickets are binned into pages, and a run has one row
    per ``page`` that it overlaps, so the range lookup can use an equi-join.
    """

    runs: DataFrame
    period: int
    page_tickets: int

    @classmethod
    def of(cls, sources: DataFrame) -> Timetable:
        """Build the schedule from a DataFrame with one row per source and a positive ``share`` column."""
        queues = sources.groupBy("share").agg(count("*").alias("n_members"))
        totals = queues.agg(
            F.sum("share"), F.sum(col("share") * col("n_members"))
        ).first()
        n_rounds, period = (total or 0 for total in totals)
        if n_rounds > MAX_TURNS:
            raise ValueError(
                f"the distinct shares add up to {n_rounds}; scale them down to {MAX_TURNS}"
            )
        max_runs = max(2 * n_rounds, 1)
        page_size = max(math.ceil(period / max_runs), 1)
        pages = expr(f"explode(sequence(first DIV {page_size}, last DIV {page_size}))")
        runs = _schedule_earliest_deadline_first(queues, period, max_runs).withColumn(
            "page", pages
        )
        return cls(stored(runs), period, page_size)

    def with_slots(self, blocks: DataFrame) -> DataFrame:
        """Add each ``block``'s ``slot``.

        ``member`` is the index of the block's source among the ``n_members`` with the same ``share``.
        """
        ticket = expr("block % share * n_members + member")
        join_conditions = [
            col("share") == col("queue"),
            _integer_divide(ticket, lit(self.page_tickets)) == col("page"),
            ticket.between(col("first"), col("last")),
        ]
        slot = expr(f"block DIV share * {self.period} + tick - first") + ticket
        joined = blocks.join(broadcast(self.runs), join_conditions, "left")
        return joined.withColumn("slot", slot).drop(*self.runs.columns)


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)


def _schedule_earliest_deadline_first(
    queues: DataFrame, period: int, max_runs: int
) -> DataFrame:
    """Return the runs of one period. Deadline ties are broken in favor of the smaller share."""

    def get_round(queue: Column) -> Column:
        return _integer_divide(queue["served"], queue["n_members"])

    def get_release_time(queue: Column) -> Column:
        return _integer_divide(get_round(queue) * period, queue["share"])

    def build_candidate(queue: Column) -> Column:
        return struct(
            _integer_divide(
                (get_round(queue) + 1) * period + queue["share"] - 1, queue["share"]
            ).alias("deadline"),
            queue["share"].alias("queue"),
            queue["served"].alias("first"),
            (queue["n_members"] - queue["served"] % queue["n_members"]).alias("length"),
        )

    def append_run(state: Column, selected: Column) -> Column:
        def update_served_count(queue: Column) -> Column:
            increment = when(
                queue["share"] == selected["queue"], selected["length"]
            ).otherwise(0)
            return queue.withField("served", queue["served"] + increment)

        run = struct(
            selected["queue"].alias("queue"),
            selected["first"].alias("first"),
            (selected["first"] + selected["length"] - 1).alias("last"),
            state["tick"].alias("tick"),
        )
        return struct(
            (state["tick"] + selected["length"]).alias("tick"),
            transform(state["queues"], update_served_count).alias("queues"),
            array_append(state["runs"], run).alias("runs"),
        )

    def schedule_next_run(state: Column, _: Column) -> Column:
        tick = state["tick"]
        ready_queues = F.filter(
            state["queues"], lambda queue: get_release_time(queue) <= tick
        )
        future_releases = F.filter(
            transform(state["queues"], get_release_time), lambda time: time > tick
        )

        def run_until_next_release(acc: Column, selected: Column) -> Column:
            length = least(selected["length"], array_min(future_releases) - tick)
            # Aggregating over a one-element array binds the value, so it is not recomputed at each use.
            return aggregate(
                array(selected.withField("length", length)), acc, append_run
            )

        selected = array(array_min(transform(ready_queues, build_candidate)))
        return when(
            tick < period, aggregate(selected, state, run_until_next_release)
        ).otherwise(state)

    initial_state = struct(
        expr("0L AS tick"),
        collect_list(struct("share", "n_members", expr("0L AS served"))).alias(
            "queues"
        ),
        array().cast(_RUNS_TYPE).alias("runs"),
    )
    final_state = aggregate(
        sequence(lit(1), lit(max_runs)), col("start"), schedule_next_run
    )
    return queues.agg(initial_state.alias("start")).select(inline(final_state["runs"]))
