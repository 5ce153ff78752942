"""Tables that persist across snapshots: the book catalogue, its history and the name dimensions."""
