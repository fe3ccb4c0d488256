"""Column expressions: trip-time parsing, durations, calendar parts, ages and distances."""
