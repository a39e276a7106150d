"""Make the library's own functions usable inside Python workers.

Functions handed to ``mapInPandas`` are pickled on the driver. Registering
the package with PySpark's cloudpickle ships them by value, so executors do
not need the package installed.
"""

from __future__ import annotations

_done = False


def ship_package() -> None:
    global _done
    if _done:
        return
    from pyspark import cloudpickle

    import ledgerline

    cloudpickle.register_pickle_by_value(ledgerline)
    _done = True
