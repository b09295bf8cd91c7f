"""Table readers and writers for landing folders, data layers, snapshots and scratch storage."""
