"""Models trained on ratings, tags and text. Any state that scales with the input is kept in DataFrames."""
