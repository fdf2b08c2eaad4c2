"""Readers and writers: the raw feed, correction CSVs, typed CSV loads, the
id-range feed reader and the table store used for staging and the star."""
