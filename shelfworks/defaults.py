"""Default job parameters, fixed so that reruns are reproducible."""

from datetime import datetime

# End of the latest financial year. Jobs use the current time when passed None instead.
AS_OF = datetime(2024, 6, 1)

SEED = 42
