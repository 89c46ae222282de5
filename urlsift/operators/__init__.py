"""DataFrame-in, DataFrame-out building blocks: sampling, features, models,
evaluation and distributed running totals."""
