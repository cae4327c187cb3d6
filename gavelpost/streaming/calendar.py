"""Registration reminders over a moving window: each registration is reminded once, when it is due.

Pending registrations are partitioned by the day on which they become due. As the clock advances,
only the partitions it has reached are read, so the cost of a tick depends on the rows it releases
rather than on the size of the backlog. If the auctions or their settings change, all pending
registrations are rescheduled.
"""

from __future__ import annotations

from contextlib import closing
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import ceil, coalesce, col, greatest, lit, when

from gavelpost.domain import DEFAULT_RUN_TIME, DEFAULT_RUN, REGISTRATION, Run
from gavelpost.functions.times import (
    add_minutes,
    as_utc,
    moment,
    seconds_between,
    time_of_day,
)
from gavelpost.operators.decisions import to_auction_candidates
from gavelpost.operators.eligibility import (
    filter_eligible_bidders,
    is_open,
    with_contact,
)
from gavelpost.operators.joins import lookup_join, union_all
from gavelpost.plans import selection
from gavelpost.plans.reminders import decide
from gavelpost.sources.schemas import SPECS
from gavelpost.sources.tables import Source, Tables
from gavelpost.storage.batches import EMPTY_RANGE, SegmentStore, TimeRange
from gavelpost.storage.runs import RunStore
from gavelpost.storage.scratch import StagedCache, stage
from gavelpost.streaming.decisions import CALENDAR_TABLES
from gavelpost.streaming.feeds import FeedConfig, StreamJob
from gavelpost.streaming.progress import StreamProgress

__all__ = ["stream_moving_window_reminders"]

WINDOW_RUN_PREFIX = "window-step-"
WAITING, MISSED = "waiting", "missed"

_REGISTRATIONS = SPECS["auction_bidder"]
_HELD = f"{_REGISTRATIONS.ddl}, account_id bigint, anchor timestamp_ntz, wake_at timestamp_ntz"
# Sentinel partition date for registrations whose auction is not in the calendar yet.
_SOME_DAY = datetime(9999, 1, 1)


@dataclass(frozen=True)
class TickSchedule:
    """The fixed-interval ticks at which registrations can become due.

    Attributes:
        first_tick: Time of the first tick. A stream persists this and ``tick_minutes`` and reuses
            them on every restart.
        until: Latest time this call may advance to. Defaults to following the wall clock.
        tick_minutes: Interval between ticks, in minutes.
        most_ticks: Maximum number of ticks per step, which bounds catch-up work after an outage.
    """

    first_tick: datetime
    until: datetime | None = None
    tick_minutes: int = 60
    most_ticks: int = 7 * 24

    def __post_init__(self) -> None:
        if min(self.tick_minutes, self.most_ticks) < 1:
            raise ValueError(
                "a clock must advance by at least one tick of at least one minute"
            )
        object.__setattr__(self, "first_tick", as_utc(self.first_tick))
        object.__setattr__(self, "until", self.until and as_utc(self.until))

    def tick(self, index: int) -> datetime:
        """Return the time of the tick with the given zero-based index."""
        return self.first_tick + timedelta(minutes=index * self.tick_minutes)

    def advance(self, last_tick: int) -> int:
        """Return the next step's tick index, never less than ``last_tick`` (initially -1)."""
        elapsed = (self.until or time_of_day()) - self.first_tick
        latest_tick = elapsed // timedelta(minutes=self.tick_minutes)
        return max(last_tick, min(latest_tick, last_tick + self.most_ticks))

    def round_up(self, *timestamps: Column | str) -> Column:
        """Return the first tick at or after all of the given timestamps, ignoring nulls."""
        start = moment(self.first_tick)
        ticks = ceil(
            seconds_between(start, greatest(start, *timestamps))
            / (60 * self.tick_minutes)
        )
        return add_minutes(start, ticks.cast("long") * self.tick_minutes)


# Covers the three weeks around the default run time, for trial runs.
TRIAL_CLOCK = TickSchedule(
    DEFAULT_RUN_TIME - timedelta(days=14), DEFAULT_RUN_TIME + timedelta(days=7)
)


def stream_moving_window_reminders(
    spark: SparkSession,
    source: Source,
    run: Run = DEFAULT_RUN,
    out: str | None = None,
    feed: FeedConfig = FeedConfig(),
    clock: TickSchedule | None = None,
) -> DataFrame:
    """Buffer each registration until its auction enters the reminder window, then queue a reminder.

    ``due_at`` is the first tick between the auction's reminder time and its anchor that is not
    before the registration. A registration that arrives after that tick is decided immediately.
    One with no such tick is marked 'missed' once the anchor passes. The result also includes
    registrations that are still 'waiting'.

    Bidder eligibility is checked when the registration becomes due. Without a ``clock``, the job
    advances to ``run.now``, or follows the wall clock if the feed runs continuously.
    """
    store = RunStore.for_run(spark, out, run)
    if clock is None:
        default_clock = TickSchedule(run.now, None if feed.every else run.now)
        clock = TRIAL_CLOCK if run is DEFAULT_RUN else default_clock
    static_tables = (*CALENDAR_TABLES, "users")
    job = StreamJob(
        spark, source, store.root.path, feed, "moving_window_stream", static_tables
    )
    progress = StreamProgress(store, REGISTRATION, WINDOW_RUN_PREFIX)
    with closing(StagedCache()) as calendar_cache:
        window = _WindowState(job, progress, run, clock, calendar_cache)
        job.run(job.read("auction_bidder"), window.step, idle=window.step)

    rows = union_all([progress.decisions(), window.waiting()])
    registration_cols = "auction_id", "user_id", "account_id", "registered_on"
    return rows.select(*registration_cols, "anchor", "due_at", "outcome")


class _WindowState:
    """State of a moving-window stream: its buffered registrations and last processed tick."""

    def __init__(
        self,
        job: StreamJob,
        progress: StreamProgress,
        run: Run,
        clock: TickSchedule,
        calendar_cache: StagedCache,
    ) -> None:
        if saved_schedule := progress.state.get("ticks"):
            first_tick, minutes = saved_schedule
            clock = replace(
                clock,
                first_tick=datetime.fromisoformat(first_tick),
                tick_minutes=minutes,
            )
        self._progress = progress
        self._job = job
        self._run = run
        self._clock = clock
        self._calendars = calendar_cache
        self._held = SegmentStore(job.folder / "held", _HELD, "wake_at", period="day")

    def waiting(self) -> DataFrame:
        """Return buffered registrations of currently eligible bidders for auctions in the calendar."""
        buffered = self._held.open(self._progress.state.get("held", {})).where(
            "anchor IS NOT NULL"
        )
        return _join_eligible_bidders(buffered, self._job.current().tables).withColumn(
            "outcome", lit(WAITING)
        )

    def step(self, batch: DataFrame | None = None, batch_id: int | None = None) -> bool:
        """Advance the clock, decide the registrations that are due and buffer the rest.

        Returns whether any progress was committed.
        """
        if batch is not None and self._progress.has_taken(batch_id):
            return False
        state = self._progress.state
        snapshot = self._job.current()
        clock = self._clock
        last_tick = state.get("tick", -1)
        calendar_version = snapshot.stamp(*CALENDAR_TABLES)
        tick = clock.advance(last_tick)
        partitions = self._held.select(state.get("held", {}))
        now = clock.tick(tick)
        due_range = TimeRange(last=now) if tick > last_tick else EMPTY_RANGE
        to_read = (
            self._held.select(partitions, due_range)
            if calendar_version == state.get("calendar")
            else partitions
        )
        schedule = clock.first_tick.isoformat(), clock.tick_minutes
        state_updates = {"ticks": schedule, "tick": tick, "calendar": calendar_version}
        if batch is None and not to_read:
            if tick > last_tick:
                self._progress.commit(None, self._run, now, None, {}, **state_updates)
            return tick > last_tick

        tables = snapshot.tables
        buffered = self._held.open(to_read)
        rows = buffered.select(*_REGISTRATIONS.columns)
        calendar = self._calendars.get(
            calendar_version, partial(_build_auction_calendar, tables, self._run)
        )
        scheduled = stage(
            _schedule_registrations(
                rows if batch is None else rows.unionByName(batch), calendar, clock
            )
        )
        is_ready = col("wake_at") <= moment(now)
        candidates = to_auction_candidates(
            _join_eligible_bidders(scheduled.where(is_ready), tables)
        )
        decisions = decide(
            candidates, tables, REGISTRATION, self._run, ["due_at"]
        ).withColumn(
            "outcome", when(col("due_at").isNull(), MISSED).otherwise(col("outcome"))
        )
        retained_partitions = {
            day: partitions[day] for day in partitions.keys() - to_read.keys()
        }
        pending = scheduled.where(~is_ready).select(buffered.columns)
        write_pending = partial(self._held.add, retained_partitions, rows=pending)
        self._progress.commit(
            batch_id,
            self._run,
            now,
            decisions,
            {"held": write_pending},
            **state_updates,
        )
        return True


def _build_auction_calendar(tables: Tables, run: Run) -> DataFrame:
    """Return open auctions that can become due, with their times, plus those flagged ``closed``."""
    schedulable = selection.build_open_auction_calendar(tables, run).where(
        col("lead_hours") >= 0
    )
    closed = tables.auction.where(~is_open(tables.codes).eqNullSafe(True))
    return union_all(
        [
            schedulable.select(
                "auction_id", "account_id", "sale_no", "remind_at", "anchor"
            ),
            closed.select(col("id").alias("auction_id"), lit(True).alias("closed")),
        ]
    )


def _schedule_registrations(
    registrations: DataFrame, calendar: DataFrame, clock: TickSchedule
) -> DataFrame:
    """Add ``due_at`` and ``wake_at``, the earliest time at which a registration can be decided."""
    active = lookup_join(registrations, calendar, "auction_id", "left").where(
        "closed IS NULL"
    )
    tick = clock.round_up("remind_at", "registered_on")
    with_due_at = active.withColumn("due_at", when(tick <= col("anchor"), tick))
    return with_due_at.withColumn(
        "wake_at", coalesce("due_at", "anchor", moment(_SOME_DAY))
    )


def _join_eligible_bidders(registrations: DataFrame, tables: Tables) -> DataFrame:
    users = tables.matching("users", registrations.select("user_id"))
    return with_contact(registrations, filter_eligible_bidders(users, tables.codes))
