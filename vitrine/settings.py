"""Business constants of the dashboard: thresholds, status words and labels.

The defaults are the standard rules of the dashboard; pass another
``Settings`` to change them for one run.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

# Reporting reference time of the retail tables (shop wall-clock time).
DEFAULT_AS_OF = datetime(2026, 7, 1, 0, 0, 0)
# Same instant for the shop tables, which store UTC instants.
DEFAULT_AS_OF_UTC = datetime(2026, 7, 1, 0, 0, 0, tzinfo=timezone.utc)

# Raise it with every change to how figures are computed: written results of older rules are then
# computed anew instead of being found.
RULES_VERSION = 3

# Order status words as they appear in the sales export (lower-cased).
STATUS_OPEN = "em aberto"
STATUS_LATE = "atrasado"
STATUS_CANCELLED = "cancelado"

# Labels shown on the dashboard for the codes the operators emit.
REORDER_LABELS = {"buy": "COMPRAR 🚨", "ok": "OK"}
STRATEGIC_LABELS = {
    "stockout": "🚨 Ruptura",
    "hero": "💎 Produto Herói",
    "dead_critical": "💀 Estoque Morto (Crítico)",
    "slow": "🐢 Estoque Lento",
    "normal": "📦 Normal",
}

# Token badges of the admin roster and the icons of the report modules.
TOKEN_BADGES = {"valid": "🟢", "expiring": "🟡", "other": "🔴"}
MODULE_ICONS = (("access_commander", "🏠"), ("access_inventory", "📦"), ("access_performance", "💰"))
MODULE_NAMES = (("access_commander", "commander"), ("access_inventory", "inventory"),
                ("access_performance", "performance"))

# Audit trail actions written by the admin jobs.
ACTION_REGISTERED = "Cadastro de cliente"
ACTION_UPDATED = "Atualização de cliente"
ACTION_CONNECTED = "Primeira autorização do ERP"


@dataclass(frozen=True)
class Settings:
    """Thresholds of the three reports. Day counts are exact 24-hour spans."""

    short_days: int = 30          # revenue growth, ticket, gross profit, daily chart
    long_days: int = 90           # velocity and the 90-day daily comparison
    reorder_days: int = 15        # buy when cover is below this
    urgent_horizon: int = 7       # executive stock-out list
    watch_horizon: int = 30       # inventory watch list
    idle_days: int = 90           # dead stock: idle strictly longer than this
    hero_days: int = 30           # class A products idle less than this are heroes
    critical_value: float = 500   # dead stock above this value is critical
    markup: float = 2.5           # lost revenue prices stock cost at this markup
    key_min_share: float = 0.05   # a key SKU holds more than this share of 30-day revenue
    key_max_days: int = 5         # a key SKU is at risk below this cover
    abc_a: float = 0.8
    abc_b: float = 0.95
    no_demand_cover: float = 999.0
    urgent_n: int = 10
    watch_n: int = 15
    dead_n: int = 15
    catalog_dead_n: int = 5
    margin_n: int = 15
    audit_n: int = 200
    token_minutes: int = 10
    token_default_seconds: int = 3600


DEFAULTS = Settings()
