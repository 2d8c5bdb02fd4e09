"""Contact-centre reporting on Spark: call marts, incident reports, workbook loads and the service desk."""
