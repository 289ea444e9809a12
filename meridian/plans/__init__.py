"""End-to-end jobs. Each query function takes a session and a data folder and returns the result DataFrame;
``run_*`` functions also write the reports and quarantine outputs of a job."""
