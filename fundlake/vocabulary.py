"""Dataset, fund, metric and total names used in the regulators' publications."""

# Datasets published as HTML tables.
AGGREGATE_PORTFOLIOS = "carteras_inversion_agregadas"
DETAILED_PORTFOLIOS = "carteras_inversion"
STATEMENTS = "eeff"
PAGE_DATASETS = (AGGREGATE_PORTFOLIOS, DETAILED_PORTFOLIOS, STATEMENTS)

# Datasets published as files.
DAILY_PRICES = "precios_if"
MONTHLY_BALANCES = "balance_d1"
UNIT_VALUES = "valores_cuota"
FILE_DATASETS = (DAILY_PRICES, MONTHLY_BALANCES, UNIT_VALUES)

# Request alias for both portfolio datasets, and the index page that lists the workbooks.
ALL_PORTFOLIOS = "ambos"
WORKBOOK_LIST = "estadisticas"

# Display names of the five risk classes, ordered from highest to lowest risk.
FUND_LABELS = {
    "A": "Fondo A Más riesgoso",
    "B": "Fondo B Riesgoso",
    "C": "Fondo C Intermedio",
    "D": "Fondo D Conservador",
    "E": "Fondo E Más conservador",
}
FUNDS = tuple(FUND_LABELS)
DEFAULT_FUND = "C"

# Metrics: millions of dollars and percent of the agent's assets, keyed by their published column headers.
AMOUNT = "MMUSD"
SHARE = "PCT"
METRIC_NAMES = {"MMUS$": AMOUNT, "%Fondo": SHARE}
METRICS = (AMOUNT, SHARE)

# Labels of published totals: across agents, across instruments, and across administrators in the assets workbook.
TOTAL = "TOTAL"
TOTAL_LINE = "TOTAL ACTIVOS"
SYSTEM = "SISTEMA"
