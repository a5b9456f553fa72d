"""holdlake: a Spark lakehouse for periodic brokerage position snapshots.

Raw JSON captures land in a bronze layer, are conformed into typed,
date-partitioned silver snapshots, and are refined into a daily star schema
(``fact_positions`` with ``dim_asset`` and ``dim_date``).  All row work is
expressed with the DataFrame API so that Catalyst and AQE plan it.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
