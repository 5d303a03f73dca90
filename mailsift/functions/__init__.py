"""Column expressions shared by the jobs: text cleaning, dates, headers, base64 and JSON."""
