"""DataFrame transformations shared by reports, batch jobs and micro-batches.

Parameter names indicate the expected input: `messages` are raw rows with a `line` column, `lines` are
valid decoded access log lines and `events` are valid decoded forum events (see `decode`).
"""
