"""Column expressions shared by the models: clock, dates, exact rounding, scores and text keys."""
