"""Operations of a training-data pipeline: filtering, deduplication, mixing, formatting and output."""
