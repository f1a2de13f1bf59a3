"""Generic join and ranking operators over DataFrames."""
