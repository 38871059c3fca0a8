"""Default job parameters. Jobs never read the system clock, so results are reproducible."""

from datetime import datetime

RUN_TIME = datetime(2026, 1, 1, 3)
NEXT_RUN_TIME = datetime(2026, 1, 2, 3)
TRAINING_CUTOFF = datetime(2025, 7, 1)
SCHEDULER_USER = "svc_scheduler"
READER = "lead_analyst"
ENABLED_ROLES = ("desk_finance", "desk_letting", "desk_energy", "lead_analyst")
