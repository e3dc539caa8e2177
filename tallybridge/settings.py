"""Defaults shared by several jobs. Each can be overridden through job options."""

from datetime import datetime
from types import MappingProxyType

# Batch jobs never read the system clock, so reruns are deterministic. By default they run
# as of the close of fiscal year 2024-2025; the CLI passes the current time.
RUN_TIME = datetime(2025, 7, 1)

# The target instance and the source system whose mappings the budget and project syncs use.
SYNC_INSTANCE = "plan"
SYNC_SOURCE = "budget"

# Maximum number of retries for a failed send.
MAX_RETRIES = 3

# The tracker program that projects are enrolled in.
PROJECT_PROGRAM = "PrgProjects"

# Levels of the org-unit hierarchy.
DISTRICT_LEVEL = 3
FACILITY_LEVEL = 5

# Target system IDs of the category option combos, category combos and options that values are reported under.
DEFAULT_OPTION_COMBO = "HllvX50cXC0"
MEASURE_OPTION_COMBOS = MappingProxyType(
    {
        "approved": "abgX6hsxvaT",
        "planned": "Hwbi4DDMjjd",
        "release": "FcZgA2sys1F",
        "expenditure": "C26fobnyPLc",
    }
)
INDICATOR_CATEGORY_COMBO = "NWhCUsy6l47"
INDICATOR_ACTUAL_OPTION = "HKtncMjp06U"
INDICATOR_TARGET_OPTION = "Px8Lqkxy2si"
