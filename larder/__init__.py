"""larder: inventory event analytics on Apache Spark.

Turns a message-bus feed of stock movements and price updates into curated
tables in three layers:

* bronze   - every bus record landed once, payload parsed beside the envelope;
* silver   - valid events (one per event id) and a quarantine of invalid ones;
* gold     - running stock per product and warehouse, a type-2 price history,
             and the low-stock and quarantine marts on top.

It also prepares the reference data (product catalogue and warehouse list)
from raw retail transaction lines, and runs the data-quality checks that
guard every table.  All work is expressed with the DataFrame API so that
Catalyst plans it and the same functions serve batch and streaming jobs.
"""

__version__ = "0.1.0"
