"""Operations on text corpora for training data: filtering, de-duplication, scoring, formatting and packing."""
