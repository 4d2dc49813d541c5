"""Row-level expressions: text cleaning, risk segments, money, calendar weeks, seeded random values and p-values."""
