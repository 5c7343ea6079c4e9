"""quarry: a PySpark analytics library for a taxi-trip feed and a supply-chain warehouse.

It loads raw trip lines and pipe-delimited warehouse files into typed tables, cleans
and validates them with distributed jobs, and answers trip and warehouse reports.
Everything is expressed with DataFrame operations so Catalyst plans it and the work
scales with the cluster.
"""

__version__ = "0.1.0"
