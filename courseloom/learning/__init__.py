"""Models trained on course text to impute missing catalog values and improve search recall."""
