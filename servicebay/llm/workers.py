"""Settings of the Python processes that run tasks."""

import gc


def collect_rarely() -> None:
    """Look for cyclic garbage once in a million new objects, not in some thousand.

    Tasks that hold many small lists without cycles otherwise spend half their time on walking them.
    """
    gc.set_threshold(1_000_000, 20, 20)
