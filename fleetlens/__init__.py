"""fleetlens: Spark jobs over vehicle lifecycle records.

Production, sale, after-sale repair and battery-retirement records arrive as
raw text exported from many enterprise databases. The jobs screen them,
measure reporting delays in working days against a holiday calendar, list
overdue vehicles, follow monthly volumes, profile the fleet and its owners,
and publish the results as snapshots.
"""

__version__ = "0.1.0"
