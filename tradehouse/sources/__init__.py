"""Data sources and sinks: the CSV feed, landed tables, the warehouse and exports."""
