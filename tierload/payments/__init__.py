"""Card payments warehouse jobs, built on the library's sources, loads and targets."""
