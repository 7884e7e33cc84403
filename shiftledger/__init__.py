"""Time-clock data on Spark: punches from terminals, field sales and service shifts, merged and sent to HR."""

from shiftledger.rules import DEFAULT_RULES, Rules
from shiftledger.session import build_session
from shiftledger.sources.staging import staging_scope
from shiftledger.sources.warehouse import Warehouse

__all__ = ["DEFAULT_RULES", "Rules", "Warehouse", "build_session", "staging_scope"]
