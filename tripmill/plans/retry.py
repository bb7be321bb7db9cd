"""Process months as one batch, with per-month retries to isolate failures."""

import logging
from collections.abc import Callable

from tripmill.errors import ConcurrentRunError

log = logging.getLogger(__name__)


def run_with_per_month_retry(
    stage_name: str, run_stage: Callable[[list[str]], object], months: list[str]
) -> list[str]:
    """Run a stage for all months in one batch; on failure, retry each month separately, in order.

    Returns the months that also failed on retry.
    """

    def try_run(batch: list[str]) -> bool:
        try:
            run_stage(batch)
        except ConcurrentRunError:
            raise
        except Exception:
            log.exception("%s failed for %s", stage_name, ", ".join(batch))
            return False
        return True

    if not months or try_run(months):
        return []
    return [month for month in months if not try_run([month])]
