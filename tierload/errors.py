"""Load validation errors. All are raised before the target is modified."""


class LoadRefused(ValueError):
    """The load was rejected because the batch or its target definition is invalid."""


class SchemaMismatch(LoadRefused):
    """The batch schema does not match the target table's schema."""


class InvalidPeriodColumn(LoadRefused):
    """The period column is unspecified, missing from the batch, or not a date or timestamp."""


class UndatedRows(LoadRefused):
    """Rows are missing the timestamp the load is ordered by, and no quarantine is configured."""
