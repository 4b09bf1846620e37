-- With nothing late, the stream stores what a batch counts.
SELECT * FROM {domain_facts}
