"""The warehouse and the jobs that process monthly files through its layers into published views."""
