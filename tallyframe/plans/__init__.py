"""Jobs per table family. Each job is a function of ``(spark, base_dir)``
(plus parameters) that reads the tables it needs from ``base_dir`` and
returns a lazy DataFrame; ``write_*`` functions write the reports."""
