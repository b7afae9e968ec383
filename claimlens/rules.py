"""The constants and wording of a duplicate-payment audit rule.

A rule is plain data: the filters that decide which claim lines may be
audited, how lines are matched, the thresholds applied to totals, the
constants stamped on each finding and the comment templates.  Every audit
operator takes a rule, so a second rule is a new ``AuditRule`` value, not new
code.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal


@dataclass(frozen=True)
class Scenario:
    """One way two claim lines can describe the same service.

    ``hcpc`` is ``"equal"`` when the service codes must match, or ``"differ"``
    when both lines carry a service code and the codes differ (the revenue
    code still has to match).
    """

    bucket: str
    hcpc: str = "equal"


# Discharge statuses a counterpart line may carry (two-character codes).
COUNTERPART_DISCHARGE_STATUSES = (
    "01", "02", "03", "04", "05", "06", "07", "09", "21", "30", "43", "50", "51",
    "61", "62", "63", "64", "65", "66", "69", "70", "82", "83", "85", "86", "90",
    "91", "93", "94",
)

# Bill types that are never audited, and bill-type prefixes that are never audited.
DENIED_BILL_TYPES = (
    "0112", "0113", "0115", "0117", "0132", "0133", "0211", "0212", "0213", "0214",
)
DENIED_BILL_TYPE_PREFIXES = ("02", "03")

# Subject bill type -> counterpart bill types it may pair with.
BILL_TYPE_PAIRS = (
    ("0131", ("0131", "0137")),
    ("0111", ("0111", "0117")),
)

# Rule ids whose earlier findings suppress a claim.
SUPPRESSING_RULE_IDS = (0, 1, 14, 1490)

LETTER_TEMPLATE = (
    "Our payment review found that the services billed with codes {codes} on claim "
    "{claim} were already paid on another claim for the same member, provider and "
    "date of service under a different discharge status, so the second payment is "
    "being recovered. {closing}"
)

LETTER_CLOSINGS = {
    "PP": "This recovery follows the billing guidance of the state Medicaid program.",
    "MA": "This recovery follows the billing guidance published by the Centers for "
          "Medicare & Medicaid Services.",
}
LETTER_CLOSING_OTHER = "This recovery follows the plan's reimbursement policy."

INTERNAL_TEMPLATE = (
    "Codes {codes} were paid twice for one member, provider and day under different "
    "discharge statuses; recover the duplicate payment."
)


@dataclass(frozen=True)
class AuditRule:
    """Constants of the duplicate-payment rule (rule id 1490 by default)."""

    rule_id: str = "1490"
    lookback_months: int = 36
    min_line_paid: Decimal = Decimal("5")
    min_total: Decimal = Decimal("10")
    excluded_modifier: str = "25"
    finding_status: int = 3
    vendor_name: str = "25"
    user_id: str = "CLAIMLENS"
    counterpart_discharge_statuses: tuple = COUNTERPART_DISCHARGE_STATUSES
    denied_bill_types: tuple = DENIED_BILL_TYPES
    denied_bill_type_prefixes: tuple = DENIED_BILL_TYPE_PREFIXES
    bill_type_pairs: tuple = BILL_TYPE_PAIRS
    suppressing_rule_ids: tuple = SUPPRESSING_RULE_IDS
    scenarios: tuple = field(default=(Scenario("Scenario 1"),))
    letter_template: str = LETTER_TEMPLATE
    letter_closings: tuple = tuple(LETTER_CLOSINGS.items())
    letter_closing_other: str = LETTER_CLOSING_OTHER
    internal_template: str = INTERNAL_TEMPLATE

    def with_scenarios(self, *scenarios: Scenario) -> "AuditRule":
        from dataclasses import replace
        return replace(self, scenarios=tuple(scenarios))


DEFAULT_RULE = AuditRule()

# The second matching scenario: same revenue code, different service code.
SAME_REVENUE_OTHER_SERVICE = Scenario("Scenario 2", hcpc="differ")
