-- The mart read back from the four published tables equals the mart over the raw inputs.
SELECT * FROM {mart}
