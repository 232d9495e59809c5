"""Jobs that write data: loads, rebuilds, refreshes, exports and incremental updates."""
