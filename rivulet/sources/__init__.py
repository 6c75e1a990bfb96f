"""Sources: static tables, the partitioned summary store, landing directories and live feeds."""
