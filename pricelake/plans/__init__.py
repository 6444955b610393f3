"""Jobs: operators composed into runnable plans over a folder of survey tables."""
