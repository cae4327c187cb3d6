"""Domain model shared by all jobs: reminder kinds, outcomes, status codes, rules and runs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone

PAYMENT = "payment"
PICKUP = "pickup"
REGISTRATION = "registration"
INVOICE_KINDS = (PAYMENT, PICKUP)
KINDS = (PAYMENT, PICKUP, REGISTRATION)

QUEUED = "queued"
MISSING_EMAIL = "missing_email"
TEMPLATE_DISABLED = "template_disabled"

PAYMENT_FREQUENCY = "payment_frequency_hours"
PICKUP_FREQUENCY = "pickup_frequency_hours"

LISTED_END = "end_date_gmt"


@dataclass(frozen=True)
class Codes:
    """Status, flag and type codes used in an installation's source tables."""

    user_active: int = 1
    flag_no_approval: int = 1
    flag_blocked: int = 2
    invoice_pending: int = 1
    invoice_paid: int = 2
    auction_open: tuple[int, ...] = (1, 2)
    live_types: tuple[str, ...] = ("live", "hybrid")
    timed_types: tuple[str, ...] = ("timed",)
    listing_in_auction: tuple[int, ...] = (1, 2)
    listing_received: int = 3


@dataclass(frozen=True)
class Rules:
    """Installation-specific business rules for the reminder jobs.

    Attributes:
        payment_switch: Name of the setting that enables the payment job when positive.
        payment_wait: Name of the setting that holds the interval between payment runs, in hours.
        per_account: Whether each account uses its own settings instead of the main account's.
        registration_checks_template: Whether a disabled template stops registration reminders.
        registration_always_advances: Whether the registration cursor advances even when invalid.
    """

    payment_switch: str
    payment_wait: str
    per_account: bool = False
    registration_checks_template: bool = True
    registration_always_advances: bool = False

    def gate_settings(self, kind: str) -> tuple[str, str]:
        """Return the names of the enable and interval settings that throttle an invoice job."""
        if kind == PAYMENT:
            return self.payment_switch, self.payment_wait
        return PICKUP_FREQUENCY, PICKUP_FREQUENCY


CURRENT_RULES = Rules(payment_switch=PICKUP_FREQUENCY, payment_wait=PICKUP_FREQUENCY)
LEGACY_RULES = Rules(
    payment_switch=PAYMENT_FREQUENCY,
    payment_wait=PICKUP_FREQUENCY,
    registration_checks_template=False,
    registration_always_advances=True,
)
TENANT_RULES = Rules(
    payment_switch=PAYMENT_FREQUENCY, payment_wait=PAYMENT_FREQUENCY, per_account=True
)


def validate_kinds(*kinds: str) -> None:
    """Raise ``ValueError`` unless every argument is a reminder kind."""
    unknown = sorted(set(kinds) - set(KINDS))
    if unknown:
        raise ValueError(f"unknown reminder kinds {unknown}; choose from {list(KINDS)}")


@dataclass(frozen=True)
class Run:
    """Configuration for a single run of the reminder jobs.

    Attributes:
        run_id: Identifies the run's outputs. A retry uses the same ``run_id`` and ``now``.
        now: Run timestamp, converted to UTC and truncated to seconds. Naive values are read as UTC.
        rules: The installation's rules for interpreting frequency and template settings.
        script_interval_hours: Scheduling interval to use for accounts without a state row.
        main_account_id: Account whose settings apply globally. Defaults to the smallest account id.
        template_keys: Overrides for the default ``<kind>_reminder`` template, keyed by kind.
        names: Audit log labels, keyed by kind.
        lot_end: Spark SQL expression for the end time of a lot in a timed auction. It can
            reference the columns of the lot's listing and auction.
        mailbox_limit: Maximum messages per mailbox per cycle. Excess messages are deferred.
    """

    run_id: str
    now: datetime
    rules: Rules = CURRENT_RULES
    script_interval_hours: int | None = 72
    main_account_id: int | None = None
    template_keys: Mapping[str, str] = field(default_factory=dict)
    names: Mapping[str, str] = field(default_factory=dict)
    lot_end: str = LISTED_END
    mailbox_limit: int | None = None

    def __post_init__(self) -> None:
        if not isinstance(self.run_id, str) or not self.run_id:
            raise ValueError(f"a run id is non-empty text, not {self.run_id!r}")
        if self.mailbox_limit is not None and self.mailbox_limit < 1:
            raise ValueError(f"a mailbox limit is at least 1, not {self.mailbox_limit}")
        validate_kinds(*self.template_keys, *self.names)
        now_utc = self.now.astimezone(timezone.utc) if self.now.tzinfo else self.now
        object.__setattr__(self, "now", now_utc.replace(microsecond=0, tzinfo=None))

    def template_key(self, kind: str) -> str:
        """Return the email template key that this run uses for a reminder kind."""
        return self.template_keys.get(kind, f"{kind}_reminder")


# Fixed defaults, rather than the system time, keep calls without a timestamp or run deterministic.
# The default run is for testing only and is rejected when an output directory is given.
DEFAULT_RUN_TIME = datetime(2024, 1, 15)
DEFAULT_RUN = Run("007", DEFAULT_RUN_TIME, names={PICKUP: "Collection"})
