"""tidyledger: auditable data curation and retail analytics on Apache Spark.

The package scores the quality of raw retail feeds, repairs them with reusable
DataFrame operators while recording every repair in an audit log, joins sales,
inventory and customer feedback into one master table, and answers management
questions on that table.  Everything is expressed with the DataFrame API so that
Catalyst and adaptive query execution choose the physical plan.
"""

__version__ = "0.1.0"
