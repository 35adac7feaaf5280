"""Named queries over a folder of trade tables, the end-to-end migration
check and the batch jobs that write their outputs."""
