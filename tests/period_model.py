"""Pure-Python reference implementation of the period load, for `(id, time, stamp)` rows."""


def get_year_month(timestamp):
    return None if timestamp is None else (timestamp.year, timestamp.month)


def get_replaced_rows(existing_rows, batch):
    timestamps = [row[1] for row in batch if row[1] is not None]
    months = {get_year_month(timestamp) for timestamp in timestamps}
    return [
        row
        for row in existing_rows
        if get_year_month(row[1]) in months
        and min(timestamps) <= row[1] <= max(timestamps)
    ]


def simulate_period_load(existing_rows, batch):
    valid_rows = [row for row in batch if row[1] is not None]
    months = {get_year_month(row[1]) for row in valid_rows}
    unaffected_rows = [
        row for row in existing_rows if get_year_month(row[1]) not in months
    ]
    retained_rows = (
        set(existing_rows)
        - set(unaffected_rows)
        - set(get_replaced_rows(existing_rows, valid_rows))
    )
    return [*unaffected_rows, *retained_rows, *set(valid_rows)]
