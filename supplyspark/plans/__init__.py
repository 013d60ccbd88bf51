"""Supply-chain plans: cleaning, the star schema and the KPIs, as DataFrame functions."""
