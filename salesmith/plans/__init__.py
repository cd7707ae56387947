"""Jobs: the sales ETL and its reports, each runnable against a tables folder."""
