"""procurelens: procurement analytics on Spark.

Cleans supplier, invoice, tax-filing and delivery records; scores and ranks suppliers;
reconciles invoices with suppliers' filings to find input tax credit at risk; raises
rule-based risk flags; and produces report tables. Every step is a DataFrame job.
"""

__version__ = "0.1.0"
