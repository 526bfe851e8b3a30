"""Ledger entry types and how each contributes to revenue and cost."""

from dataclasses import dataclass


@dataclass(frozen=True)
class EntryType:
    """The accounting treatment of an entry type. Signs depend on the type, not on debit or credit.

    Attributes:
        name: The ledger's `transactiontype`, uppercased.
        gross_sign: Its sign in GBP gross revenue, or 0 if it is excluded.
        local_sign: Its sign in local-currency gross revenue.
        is_cost: Whether it is a cost borne by the processor.
        since_cutover: Whether it is included only from the revenue cutover onward.
    """

    name: str
    gross_sign: int = 0
    local_sign: int = 0
    is_cost: bool = False
    since_cutover: bool = False

    @property
    def bucket(self) -> str:
        """The name of the GBP amount column for this entry type."""
        return f"{self.name.lower()}_amount_gbp"


ENTRY_TYPES = (
    EntryType("FEE", gross_sign=1, local_sign=1),
    EntryType("NETWORK_FEE", gross_sign=1, local_sign=1, since_cutover=True),
    EntryType("NETWORK_FEE_COVERAGE", gross_sign=1, local_sign=1),
    EntryType("TOPUP_EXTERNAL", gross_sign=1),
    EntryType("FEE_REFUND", gross_sign=-1, local_sign=-1),
    EntryType("NETWORK_FEE_REFUND", gross_sign=-1, local_sign=-1),
    EntryType("TRANSFER_EXTERNAL", gross_sign=-1, local_sign=-1),
    EntryType("NETWORK_INTERNAL", is_cost=True, since_cutover=True),
)

# The two legs of an FX transaction. These are the only entries signed by their debit/credit side.
# They count toward local-currency gross revenue but not GBP gross revenue.
EXCHANGE = EntryType("FX")

BUCKETS = tuple(entry_type.bucket for entry_type in (*ENTRY_TYPES, EXCHANGE))
