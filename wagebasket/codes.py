"""Codes and labels used in the statistical source tables."""

# payroll.value_type_code
GROSS_WAGE = 5958
HEADCOUNT = 316

# payroll.calculation_code
FULL_TIME_EQUIVALENT = 200
PHYSICAL_PERSONS = 100

# payroll.unit_code
CURRENCY = 200
THOUSAND_PERSONS = 80403

# The unit in which each value type is reported.
UNIT_BY_VALUE_TYPE = {GROSS_WAGE: CURRENCY, HEADCOUNT: THOUSAND_PERSONS}

# The label for the all-industry wage in the mart.
TOTAL_LABEL = "Celkem odvětví ČR"

# The category names of milk and bread.
STAPLE_FOODS = ("Mléko polotučné pasterované", "Chléb konzumní kmínový")

# The country covered by the wage and price data, and the continent it is compared with.
HOME_COUNTRY = "CZE"
HOME_CONTINENT = "Europe"
