-- The bucket number of the label $1, or NULL.
list_position(
  ['0=CURRENT', 'A=1-30', 'B=31-60', 'C=61-90', 'D=91-120', 'E=121-150', 'F=151-180', 'G=180+'], $1
) - 1
