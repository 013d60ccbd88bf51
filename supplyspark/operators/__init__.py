"""Generic DataFrame operators used by the supply-chain plans."""
